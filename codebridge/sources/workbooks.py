"""Reading a folder of spreadsheet workbooks (``.xlsx``) into positioned text cells.

Spark has no workbook source, so the folder is listed and loaded with the
``binaryFile`` source (one row per file, packed into partitions by size) and
each file is decoded on the executors by ``mapInPandas`` with the standard
library's zip and XML modules. A workbook cannot be split, so the read scales
with the number of files, each decoded where it lands.

The first sheet of each workbook becomes rows of ``_file`` (the file name),
``_row`` (the 1-based sheet row number) and cells ``c1..cN`` holding the
cell text exactly as stored; rows with no cell value are skipped, missing
cells are null.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The decoding functions run in Python workers; shipping this module's code
# with them means the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def workbook_schema(n_cells: int) -> T.StructType:
    fields = [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
    return T.StructType(fields + [T.StructField(f"c{i}", T.StringType()) for i in range(1, n_cells + 1)])


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    first = workbook.find(f"{{{MAIN_NS}}}sheets/{{{MAIN_NS}}}sheet")
    rel_id = first.get(f"{{{REL_NS}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{MAIN_NS}}}t")) for si in root.findall(f"{{{MAIN_NS}}}si")]


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(f"{{{MAIN_NS}}}is")
        return None if inline is None else "".join(t.text or "" for t in inline.iter(f"{{{MAIN_NS}}}t"))
    value = cell.find(f"{{{MAIN_NS}}}v")
    if value is None:
        return None
    text = value.text or ""
    return shared[int(text)] if kind == "s" else text


def iter_workbook_rows(name: str, content: bytes, n_cells: int) -> Iterator[tuple]:
    """Rows of the first sheet of one workbook: (file, row, c1..cN), streamed.

    The sheet is parsed incrementally and each row element is cleared once
    read, so memory holds the shared strings and one row, not the sheet.
    A value past the last of ``n_cells`` cells is an error, as is a file that is
    no ``.xlsx`` workbook.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        raise ValueError(f"{name}: not an .xlsx workbook")
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            next_row = 1
            for _, row in ElementTree.iterparse(sheet, events=("end",)):
                if row.tag != f"{{{MAIN_NS}}}row":
                    continue
                row_number = int(row.get("r") or next_row)
                next_row = row_number + 1
                cells: list[str | None] = [None] * n_cells
                next_col = 1
                for cell in row.findall(f"{{{MAIN_NS}}}c"):
                    ref = _CELL_REF.match(cell.get("r") or "")
                    col = _column_index(ref.group(1)) if ref else next_col
                    next_col = col + 1
                    text = _cell_text(cell, shared)
                    if col <= n_cells:
                        cells[col - 1] = text
                    elif text is not None:
                        raise ValueError(f"{name}: row {row_number} has a value in cell {col}, past the {n_cells} cells read")
                row.clear()
                if any(v is not None for v in cells):
                    yield (name, row_number, *cells)


def decode_workbook(name: str, content: bytes, n_cells: int) -> list[tuple]:
    """All rows of ``iter_workbook_rows`` as a list."""
    return list(iter_workbook_rows(name, content, n_cells))


def _decoder(n_cells: int, chunk_rows: int):
    columns = ["_file", "_row", *[f"c{i}" for i in range(1, n_cells + 1)]]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns)
        out["_row"] = out["_row"].astype("int64")
        return out

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows: list[tuple] = []
                for row in iter_workbook_rows(posixpath.basename(path), bytes(content), n_cells):
                    rows.append(row)
                    if len(rows) >= chunk_rows:
                        yield frame(rows)
                        rows = []
                if rows:
                    yield frame(rows)

    return decode


def read_workbook_folder(
    spark: SparkSession,
    folder: str,
    n_cells: int = 6,
    file_glob: str = "*.xls*",
    chunk_rows: int = 50_000,
) -> DataFrame:
    """Every sheet row with a value in the first sheet of each workbook in ``folder``.

    Decoded rows leave the Python worker in chunks of at most ``chunk_rows``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder).select("path", "content")
    return files.mapInPandas(_decoder(n_cells, chunk_rows), workbook_schema(n_cells))
