"""Column-level building blocks: text cleaning, code prefixes and ordered rules."""

from codebridge.functions.rules import Rule, first_failed_check, first_match
from codebridge.functions.text import (
    blank_to_null,
    clean_cell,
    digits_only,
    exact_width,
    fold_accents,
    is_digits,
    pad_code,
    prefix_if_long,
    remove_chars,
    sentence_case,
    slug,
    slug_column,
    split_list,
    unicode_trim,
)

__all__ = [
    "Rule",
    "blank_to_null",
    "clean_cell",
    "digits_only",
    "exact_width",
    "first_failed_check",
    "first_match",
    "fold_accents",
    "is_digits",
    "pad_code",
    "prefix_if_long",
    "remove_chars",
    "sentence_case",
    "slug",
    "slug_column",
    "split_list",
    "unicode_trim",
]
