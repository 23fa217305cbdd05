"""Small input tables built in tests, in the layout of the real inputs.

All codes and labels are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codebridge.sources.tables import SCHEMAS

SCNT_HEADER = ("Resumo CNAE 2.0 (ativ. divisão 2dig)", "Ativ. Divulg.", "Descr. Ativ. Divulgação (*)", "Seção ISIC Rev. 4.1")
ISIC_HEADER = ("ISIC 4.0", "Denominação ISIC", "CNAE 2.0", "Nível", "Denominação CNAE", "Observação")


def wide(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    """cnae_wide from (section, division, group) triples; one fixed label per code."""
    full = [
        (sec, f"Seção {sec}", div, f"Divisão {div}", grp, f"Grupo {grp}", grp + "0", f"Classe {grp}0", grp + "0101", f"Subclasse {grp}0101")
        for sec, div, grp in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["cnae_wide"])


def long(spark: SparkSession, codes: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, f"DESCRIÇÃO {c}") for c in codes], SCHEMAS["cnae_long"])


def scnt_sheet(spark: SparkSession, data: list[tuple[str | None, str | None]], file: str = "atividades.xlsx") -> DataFrame:
    """An activity sheet: title, blank row, header, data rows (code list, activity), two footnotes."""
    rows = [(file, 1, "Tabela de atividades", None, None, None), (file, 2, None, None, None, None), (file, 3, *SCNT_HEADER)]
    for i, (codes, activity) in enumerate(data, start=4):
        rows.append((file, i, codes, activity, None if activity is None else f"Atividade {activity}", "C"))
    last = 3 + len(data)
    rows += [(file, last + 1, "(*) nota", None, None, None), (file, last + 2, "Fonte: teste", None, None, None)]
    return spark.createDataFrame(rows, SCHEMAS["scnt_sheet"])


def isic_sheet(spark: SparkSession, pairs: list[tuple[str | None, str | None]], file: str = "isic.xls") -> DataFrame:
    """A correspondence sheet: 53 preamble rows, the header on row 54, then (isic, cnae) pairs."""
    rows = [(file, i, f"Nota {i}" if i % 10 == 0 else None, None, None, None, None, None) for i in range(1, 54)]
    rows.append((file, 54, *ISIC_HEADER))
    for i, (isic, cnae) in enumerate(pairs, start=55):
        rows.append((file, i, isic, f"ISIC {isic}", cnae, "nível", f"CNAE {cnae}", None))
    return spark.createDataFrame(rows, SCHEMAS["isic_sheet"])


def ocde(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS["ocde_sheet"])
