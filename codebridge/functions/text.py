"""Column expressions for cleaning codes and labels.

Every function here takes and returns a ``Column`` built from Spark's own
functions, so the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: ASCII controls tab to carriage return, space,
# next line, no-break space, Ogham space, the en quad to hair space range,
# line and paragraph separators, narrow no-break, medium mathematical space
# and the ideographic space.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    ]
)

# The same set as a regex character class: the ASCII controls, next line and
# the Unicode separators (category Z, every space character listed above).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# Letters with a stroke, which Unicode does not split into letter and mark.
STROKED = {"Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ħ": "H", "ħ": "h", "Ŧ": "T", "ŧ": "t"}


def _folded_letters() -> dict[str, str]:
    """Every accented Latin letter with its base letter; folding keeps a text's length."""
    letters = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {letter: base for letter, base in bases.items() if base.isascii()} | STROKED


ACCENTED, UNACCENTED = map("".join, zip(*_folded_letters().items()))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Strip outer Unicode white space (tabs and no-break spaces included)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into null; any other value passes unchanged."""
    return F.nullif(col_of(c), F.lit(""))


def clean_cell(c: Column | str) -> Column:
    """A cell as read from a sheet: trimmed, and null when nothing is left."""
    return blank_to_null(unicode_trim(c))


def digits_only(c: Column | str) -> Column:
    """Keep the characters 0-9: ``'10.11-2'`` gives ``'10112'``, ``'C'`` gives ``''``."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")


def fold_accents(c: Column | str) -> Column:
    """Replace accented Latin letters by their base letter, keeping case and length."""
    return F.translate(col_of(c), ACCENTED, UNACCENTED)


def sentence_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case the first letter of each sentence.

    A sentence starts at the beginning of the text and after ``.``, ``!`` or
    ``?`` followed by white space; its first letter is the first character of
    Unicode category L from there on (digits and punctuation are skipped). The
    text is split at those boundaries, each piece gets its first letter
    upper-cased and the pieces are joined again, all with built-in functions.
    """
    pieces = F.split(F.lower(col_of(c)), rf"(?<=[.!?])(?={WHITESPACE_CLASS})")
    pattern = r"(?s)^(\P{L}*)(\p{L}?)(.*)$"

    def capitalise(piece: Column) -> Column:
        return F.concat(
            F.regexp_extract(piece, pattern, 1),
            F.upper(F.regexp_extract(piece, pattern, 2)),
            F.regexp_extract(piece, pattern, 3),
        )

    return F.array_join(F.transform(pieces, capitalise), "")


def prefix_if_long(c: Column | str, width: int) -> Column:
    """The first ``width`` characters when the text has at least that many, else null."""
    code = col_of(c)
    return F.when(F.length(code) >= width, F.substring(code, 1, width))


def exact_width(c: Column | str, width: int) -> Column:
    """The text itself when its length is exactly ``width``, else null."""
    code = col_of(c)
    return F.when(F.length(code) == width, code)


def is_digits(c: Column | str, min_len: int, max_len: int | None = None) -> Column:
    """True when the text is ``min_len`` to ``max_len`` characters, all 0-9; null gives false."""
    hi = min_len if max_len is None else max_len
    return F.coalesce(col_of(c).rlike(f"^[0-9]{{{min_len},{hi}}}$"), F.lit(False))


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width`` when shorter; longer codes are kept whole."""
    code = col_of(c)
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def split_list(c: Column | str, separator_regex: str) -> Column:
    """Split a delimited list into an array of trimmed items; null stays null."""
    return F.transform(F.split(col_of(c), separator_regex), unicode_trim)


def slug(name: str) -> str:
    """A safe column name for a header text.

    Accents are folded to plain ASCII letters, the text is lower-cased, every
    run of characters outside a-z and 0-9 becomes one ``_`` and an edge ``_``
    is removed: ``'Descr. Ativ. Divulgação (*)'`` gives ``'descr_ativ_divulgacao'``.
    Used for column names, which live on the driver, not for data.
    """
    folded = name.translate(str.maketrans(ACCENTED, UNACCENTED))
    underscored = re.sub(r"[^a-z0-9]+", "_", folded.lower())
    return re.sub(r"^_|_$", "", underscored)


def slug_column(c: Column | str) -> Column:
    """The ``slug`` rule as a column expression, for header cells held as data."""
    folded = F.lower(fold_accents(col_of(c)))
    underscored = F.regexp_replace(folded, "[^a-z0-9]+", "_")
    return F.regexp_replace(underscored, "^_|_$", "")
