"""Reading and writing files: delimited text, Latin-1 product lists, workbooks, publishing.

Files here are made up for the tests.
"""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F

import builders
from codebridge.plans import classification, publish
from codebridge.sources.delimited import read_written_text_table, write_text_table
from codebridge.sources.tables import CLASSIFICATION_INPUTS
from codebridge.sources.workbooks import decode_workbook, read_workbook_folder


def test_text_export_round_trip_keeps_nulls_blanks_and_padding(spark, tmp_path):
    rows = [
        ("01012100", "Maçã; fresca", None),
        ("", ' aspas "duplas" ', "a,b"),
        (None, "linha\nnova", "  "),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = write_text_table(df, str(tmp_path / "out"))
    back = read_written_text_table(spark, path, ["a", "b", "c"])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    header_lines = {open(p, encoding="utf-8").readline() for p in (tmp_path / "out").glob("part-*.csv")}
    assert header_lines <= {"a,b,c\n"}


def test_latin1_product_list(spark, tmp_path):
    lines = [
        "CO_NCM;CO_UNID;CO_SH6;CO_ISIC_CLASSE;NO_NCM_POR;NO_NCM_ING",
        '"01012100";"10";"010121";NA;" Maçã; fresca ";"apple"',
        '"02020000";"10";"020200";"1011";"Carne ""bovina""";NA',
        '"03030000";"10";"030300";"";NA;"fish"',
    ]
    folder = tmp_path / "ncm"
    folder.mkdir()
    (folder / "NCM.csv").write_bytes(("\n".join(lines) + "\n").encode("iso-8859-1"))
    got = sorted(tuple(r) for r in classification.ncm_isic_map_from_text(spark, str(folder)).collect())
    assert got == [
        ("01012100", "Maçã; fresca", None),
        ("02020000", 'Carne "bovina"', "1011"),
        ("03030000", None, None),
    ]


def test_latin1_product_list_needs_its_columns(spark, tmp_path):
    folder = tmp_path / "ncm"
    folder.mkdir()
    (folder / "NCM.csv").write_bytes("CO_NCM;NO_NCM_POR\n01;x\n".encode("iso-8859-1"))
    with pytest.raises(ValueError, match="co_isic_classe"):
        classification.ncm_isic_map_from_text(spark, str(folder))


def _workbook(path, sheet_xml, shared=None):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{rels}"><Relationship Id="rId7" Type="worksheet" Target="worksheets/first.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si>{s}</si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')


def test_workbook_cells_as_stored(spark, tmp_path):
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="D3"><v>1012100</v></c></row>'
        '<row r="4"><c r="A4" s="1"/></row>'
        '<row r="5"><c r="A5" t="inlineStr"><is><t xml:space="preserve"> 85* </t></is></c><c r="C5" t="inlineStr"><is><t></t></is></c></row>'
    )
    shared = ["<t>Título</t>", "<r><t>Parte </t></r><r><t>rica</t></r>"]
    folder = tmp_path / "books"
    folder.mkdir()
    _workbook(folder / "planilha.xlsx", sheet, shared)
    rows = sorted(tuple(r) for r in read_workbook_folder(spark, str(folder), n_cells=4).collect())
    assert rows == [
        ("planilha.xlsx", 1, "Título", None, None, None),
        ("planilha.xlsx", 3, None, "Parte rica", None, "1012100"),
        ("planilha.xlsx", 5, " 85* ", None, "", None),
    ]


def test_workbook_without_cell_references(tmp_path):
    path = tmp_path / "b.xlsx"
    _workbook(path, '<row><c t="inlineStr"><is><t>a</t></is></c><c t="inlineStr"><is><t>b</t></is></c></row>')
    assert decode_workbook("b.xlsx", path.read_bytes(), 3) == [("b.xlsx", 1, "a", "b", None)]


@pytest.fixture()
def inputs_copy(spark, smallest, tmp_path):
    """The seven classification inputs of the smallest data set, copied to a folder of the test."""
    folder = tmp_path / "inputs"
    for name in CLASSIFICATION_INPUTS:
        spark.read.parquet(f"{smallest}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    return folder


def test_batch_rerun_leaves_the_same_three_tables(spark, inputs_copy, tmp_path):
    out = str(tmp_path / "published")
    first = {r.output: r.n_rows for r in publish.run_crosswalk_batch(spark, str(inputs_copy), out).collect()}
    vertical = sorted(publish.published_table(spark, out, "vertical_crosswalk").collect(), key=str)
    second = {r.output: r.n_rows for r in publish.run_crosswalk_batch(spark, str(inputs_copy), out).collect()}
    assert first == second and set(first) == {"vertical", "horizontal", "group_rules"}
    for version in (None, 1, 2):
        assert sorted(publish.published_table(spark, out, "vertical_crosswalk", version).collect(), key=str) == vertical
    assert publish.published_table(spark, out, "horizontal_crosswalk").count() == first["horizontal"]


def test_batch_fails_on_a_missing_column_before_writing(spark, inputs_copy, tmp_path):
    path = str(inputs_copy / "cnae_long.parquet")
    spark.read.parquet(path).drop("descr_cnae").write.mode("overwrite").parquet(str(tmp_path / "short"))
    spark.read.parquet(str(tmp_path / "short")).write.mode("overwrite").parquet(path)
    out = tmp_path / "published"
    with pytest.raises(ValueError, match="descr_cnae"):
        publish.run_crosswalk_batch(spark, str(inputs_copy), str(out))
    assert not out.exists()


def test_export_keeps_leading_zeros_and_accents(spark, inputs_copy, tmp_path):
    paths = publish.export_text_tables(spark, str(inputs_copy), str(tmp_path / "csv"))
    source = classification.horizontal_hierarchy(spark.read.parquet(str(inputs_copy / "cnae_wide.parquet")))
    back = read_written_text_table(spark, paths["horizontal_crosswalk"], source.columns)
    assert sorted(back.collect(), key=str) == sorted(source.collect(), key=str)
    assert back.where(F.col("cnae_divisao").startswith("0")).count() > 0
    assert back.where(F.col("cnae_grupo_descr").rlike("[ÁÂÃÇÉÊÍÓÔÕÚáâãçéêíóôõú]")).count() > 0


def test_workbook_rows_leave_in_chunks(spark, tmp_path):
    folder = tmp_path / "chunks"
    folder.mkdir()
    rows = "".join(f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>v{i}</t></is></c></row>' for i in range(1, 8))
    _workbook(folder / "longa.xlsx", rows)
    got = read_workbook_folder(spark, str(folder), n_cells=1, chunk_rows=3).collect()
    assert sorted((r._row, r.c1) for r in got) == [(i, f"v{i}") for i in range(1, 8)]


def test_command_line_publish(spark, inputs_copy, tmp_path, capsys):
    from codebridge.__main__ import main

    out = tmp_path / "cli"
    main(["publish", str(inputs_copy), str(out)])
    printed = capsys.readouterr().out
    assert "vertical" in printed and "group_rules" in printed
    assert publish.published_table(spark, str(out), "intensity_rule_table").count() > 0


def test_unused_inputs_are_checked_before_publishing(spark, inputs_copy, tmp_path):
    path = str(inputs_copy / "ncm_list.parquet")
    rows = spark.read.parquet(path).withColumn("co_ncm", F.col("no_ncm_por")).collect()[:5]
    spark.createDataFrame(rows, spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="ncm_list: no row has a code of 8 digits"):
        publish.run_crosswalk_batch(spark, str(inputs_copy), str(tmp_path / "out"))


def test_every_reader_of_the_isic_sheet_needs_its_header(spark):
    sheet = builders.isic_sheet(spark, [("1011", "10.11-2")])
    assert classification.isic_cnae_pairs(sheet).count() == 1
    moved = sheet.withColumn("_row", F.col("_row") + 1)
    with pytest.raises(Exception, match="isic.xls: expected header"):
        classification.isic_cnae_pairs(moved).collect()


def test_batch_fails_on_a_moved_header_before_writing(spark, inputs_copy, tmp_path):
    """One more preamble row in either sheet leaves all published tables as they were."""
    out = str(tmp_path / "out")
    publish.run_crosswalk_batch(spark, str(inputs_copy), out).collect()
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "out").rglob("*.parquet")}
    for name in ("isic_sheet", "scnt_sheet"):
        sheet = spark.read.parquet(f"{inputs_copy}/{name}.parquet")
        moved = tmp_path / f"moved-{name}"
        for table in CLASSIFICATION_INPUTS:
            rows = sheet.withColumn("_row", F.col("_row") + 1) if table == name else spark.read.parquet(f"{inputs_copy}/{table}.parquet")
            rows.write.parquet(f"{moved}/{table}.parquet")
        with pytest.raises(ValueError, match="header"):
            publish.run_crosswalk_batch(spark, str(moved), out)
        assert written == {p: p.stat().st_mtime_ns for p in (tmp_path / "out").rglob("*.parquet")}


def test_workbook_values_past_the_cells_read_are_an_error(tmp_path):
    path = tmp_path / "wide.xlsx"
    _workbook(path, '<row r="1"><c r="C1" t="inlineStr"><is><t>x</t></is></c></row>')
    assert decode_workbook("wide.xlsx", path.read_bytes(), 3) == [("wide.xlsx", 1, None, None, "x")]
    with pytest.raises(ValueError, match="wide.xlsx: row 1 has a value in cell 3"):
        decode_workbook("wide.xlsx", path.read_bytes(), 2)
    with pytest.raises(ValueError, match="old.xls: not an .xlsx workbook"):
        decode_workbook("old.xls", b"\xd0\xcf\x11\xe0 made up for the test", 2)
