"""Publishing the three crosswalk tables in one batch run.

The run reads the seven classification inputs with declared text schemas
(a missing column or sheet header fails it before anything is written),
builds every intermediate table and writes:

* ``vertical_crosswalk``: every code at any level with its activities,
  ISIC pairs and group intensity class;
* ``horizontal_crosswalk``: the wide hierarchy as loaded;
* ``intensity_rule_table``: the class of every manufacturing group with the
  candidates that decided it.

The rule table is written first and read back for the vertical crosswalk,
which cuts the lineage between the two. The three tables of a run form one
version of the output folder: readers see them together once all are written,
and a run that is stopped part-way leaves the earlier version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebridge.functions.text import is_digits
from codebridge.plans import classification, crosswalk
from codebridge.plans.derived import Built
from codebridge.plans.establishments import SUBCLASS
from codebridge.plans.trade import NCM_WIDTH
from codebridge.sources.delimited import read_written_text_table, write_text_table
from codebridge.sources.sinks import write_table
from codebridge.sources.tables import CLASSIFICATION_INPUTS
from codebridge.sources.versions import list_version, new_version_folder, version_folder

# Published tables: the output label and the table name, in writing order.
PUBLISHED = (
    ("group_rules", "intensity_rule_table"),
    ("horizontal", "horizontal_crosswalk"),
    ("vertical", "vertical_crosswalk"),
)


def check_codes(table: DataFrame, column: str, width: int, what: str) -> None:
    """Raise if no row has a code of ``width`` digits, as in an empty table or one with shifted columns."""
    if not table.agg(F.count_if(is_digits(column, width))).first()[0]:
        raise ValueError(f"{what}: no row has a code of {width} digits in {column}")


def build_published(spark: SparkSession, inputs_dir: str, write, read) -> dict[str, str]:
    """Build and write the three tables; returns table name to path.

    ``write(df, name)`` writes a table and returns its path; ``read(path,
    columns)`` reads a written table back.
    """
    built = Built(spark, inputs_dir)
    for name in CLASSIFICATION_INPUTS:  # opening a table checks its columns
        built.t[name]
    # No published table uses these two, but records are matched with them later.
    check_codes(classification.ncm_isic_map(built.t.ncm_list), "ncm", NCM_WIDTH, "ncm_list")
    check_codes(classification.nib_missions(built.t.nib_sheet), "cnae_subclasse", SUBCLASS, "nib_sheet")
    # Both sheets' headers are checked before the first table is replaced.
    classification.check_isic_header(built.t.isic_sheet)
    built.scnt_rows

    paths: dict[str, str] = {}
    paths["intensity_rule_table"] = write(built.rule_table, "intensity_rule_table")
    rules = read(paths["intensity_rule_table"], built.rule_table.columns)
    paths["horizontal_crosswalk"] = write(classification.horizontal_hierarchy(built.t.cnae_wide), "horizontal_crosswalk")
    vertical = crosswalk.vertical_crosswalk(built.spine, built.scnt_rows, built.pairs, rules)
    paths["vertical_crosswalk"] = write(vertical, "vertical_crosswalk")
    return paths


def published_table(spark: SparkSession, out_dir: str, name: str, version: int | None = None) -> DataFrame:
    """A table of a batch run's output, of the newest version by default."""
    return spark.read.parquet(f"{version_folder(spark, out_dir, version)}/{name}")


def run_crosswalk_batch(spark: SparkSession, inputs_dir: str, out_dir: str) -> DataFrame:
    """Publish the three tables as the next version of ``out_dir``; return the rows written per table."""
    folder = new_version_folder(out_dir)

    def write(df: DataFrame, name: str) -> str:
        return write_table(df, f"{folder}/{name}")

    paths = build_published(spark, inputs_dir, write, lambda path, columns: spark.read.parquet(path))
    list_version(spark, out_dir, folder)
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(label).alias("output"), "n_rows")
        for label, name in PUBLISHED
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def export_text_tables(spark: SparkSession, inputs_dir: str, out_dir: str) -> dict[str, str]:
    """Publish the three tables as UTF-8 comma-separated text with a header line each; return their paths."""
    folder = new_version_folder(out_dir)

    def write(df: DataFrame, name: str) -> str:
        return write_text_table(df, f"{folder}/{name}")

    def read(path: str, columns) -> DataFrame:
        return read_written_text_table(spark, path, columns)

    paths = build_published(spark, inputs_dir, write, read)
    list_version(spark, out_dir, folder)
    return paths


def read_exported_vertical(spark: SparkSession, path: str) -> DataFrame:
    """The exported vertical crosswalk read back with every column as text."""
    return read_written_text_table(spark, path, crosswalk.VERTICAL_COLUMNS)
