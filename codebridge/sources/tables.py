"""Declared schemas of the input tables and a loader that checks them.

Inputs are read with explicit schemas, never inferred, so codes such as
``'01012100'`` stay text with their leading zeros. Before a read the loader
compares the stored column names (case-insensitively) with the declared
ones and fails on a missing column, because a declared-schema read would
otherwise fill it with nulls silently.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from codebridge.functions.text import clean_cell


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _sheet(n_cells: int) -> T.StructType:
    fields = [T.StructField("_file", T.StringType(), True), T.StructField("_row", T.LongType(), True)]
    fields += [T.StructField(f"c{i}", T.StringType(), True) for i in range(1, n_cells + 1)]
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "cnae_long": _strings("cnae", "descr_cnae"),
    "cnae_wide": _strings(
        "cnae_secao",
        "cnae_secao_descr",
        "cnae_divisao",
        "cnae_divisao_descr",
        "cnae_grupo",
        "cnae_grupo_descr",
        "cnae_classe",
        "cnae_classe_descr",
        "cnae_subclasse",
        "cnae_subclasse_descr",
    ),
    "scnt_sheet": _sheet(4),
    "isic_sheet": _sheet(6),
    "ocde_sheet": _strings("isic", "ocde_class"),
    "nib_sheet": _strings("cnae_subclasse", "missao", "missao_descr", "sh4"),
    "ncm_list": _strings("co_ncm", "co_unid", "co_sh6", "co_isic_classe", "no_ncm_por", "no_ncm_ing"),
    "cnae_bridge": _strings("cnae_20", "cnae_23", "obs"),
    "establishments": T.StructType(
        [
            T.StructField("est_id", T.LongType(), True),
            T.StructField("cnae_fiscal", T.StringType(), True),
            T.StructField("cnae_secundaria", T.StringType(), True),
            T.StructField("uf", T.StringType(), True),
            T.StructField("municipio", T.StringType(), True),
            T.StructField("porte", T.StringType(), True),
            T.StructField("situacao", T.StringType(), True),
            T.StructField("data_inicio", T.TimestampType(), True),
            T.StructField("updated_at", T.TimestampType(), True),
            T.StructField("received_at", T.TimestampType(), True),
        ]
    ),
    "trade_flows": T.StructType(
        [
            T.StructField("co_ano", T.IntegerType(), True),
            T.StructField("co_mes", T.IntegerType(), True),
            T.StructField("co_ncm", T.StringType(), True),
            T.StructField("co_unid", T.StringType(), True),
            T.StructField("co_pais", T.StringType(), True),
            T.StructField("sg_uf_ncm", T.StringType(), True),
            T.StructField("co_via", T.StringType(), True),
            T.StructField("co_urf", T.StringType(), True),
            T.StructField("fluxo", T.StringType(), True),
            T.StructField("qt_estat", T.LongType(), True),
            T.StructField("kg_liquido", T.LongType(), True),
            T.StructField("vl_fob", T.LongType(), True),
            T.StructField("loaded_at", T.TimestampType(), True),
        ]
    ),
}

# Tables published with all their columns, also those that are not declared.
WHOLE_TABLES = ("cnae_wide",)

# The seven classification inputs of the crosswalk batch.
CLASSIFICATION_INPUTS = ("cnae_long", "cnae_wide", "scnt_sheet", "isic_sheet", "ncm_list", "ocde_sheet", "nib_sheet")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_columns(stored: Iterable[str], required: Iterable[str], what: str) -> None:
    """Raise when a required column is missing; names compare case-insensitively."""
    have = {c.lower() for c in stored}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, what: str | None = None, keep_others: bool = False
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking its columns exist.

    With ``keep_others``, columns that are not declared follow, as stored.
    """
    stored = spark.read.parquet(path).schema
    check_columns(stored.fieldNames(), schema.fieldNames(), what or path)
    if keep_others:
        declared = {name.lower() for name in schema.fieldNames()}
        schema = T.StructType([*schema.fields, *(f for f in stored.fields if f.name.lower() not in declared)])
    return spark.read.schema(schema).parquet(path)


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case all column names, failing if two names then collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def trimmed(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim outer white space of string cells and turn empty cells into null."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = [c for c in (columns if columns is not None else df.columns) if c in string_cols]
    return df.withColumns({c: clean_cell(c) for c in targets})


class Tables:
    """Lazily loaded inputs of one data folder, each read once per instance.

    Tables given by name take the place of those in the folder.
    """

    def __init__(self, spark: SparkSession, base_dir: str, **given: DataFrame):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = table_path(self.base_dir, name)
            self._cache[name] = read_declared(self.spark, path, SCHEMAS[name], name, keep_others=name in WHOLE_TABLES)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def cleaned(self, name: str) -> DataFrame:
        """The input with every text cell trimmed and empty cells null."""
        return trimmed(self[name])
