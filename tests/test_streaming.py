"""Streams fed in several arrival batches, with late and repeated records and a restart.

Each batch is one Parquet file in a folder the stream watches, read one file
per trigger. Records are made up for the tests.
"""

from __future__ import annotations

import collections
from datetime import datetime as t

import pytest

from codebridge.plans import establishments, trade
from codebridge.sources.tables import SCHEMAS
from codebridge.streaming import jobs as streams


def est(est_id, situacao, updated, received, code="1011201"):
    return (est_id, code, None, "SP", "3550308", None, situacao, t(2000, 1, 1), updated, received)


# Arrival order: batch 1, then 2, then 3. Establishment 1's change of March
# arrives last, after its change of May, and must not win. A repeat of a
# record arrives in a later batch.
BATCHES = [
    [est(1, "ATIVA", t(2025, 5, 1), t(2025, 5, 1)), est(2, "ATIVA", t(2025, 5, 2), t(2025, 5, 2))],
    [est(2, "BAIXADA", t(2025, 6, 1), t(2025, 6, 1)), est(3, "ATIVA", t(2025, 6, 2), t(2025, 6, 2), code="2512300")],
    [est(1, "SUSPENSA", t(2025, 3, 1), t(2025, 7, 1)), est(3, "ATIVA", t(2025, 6, 2), t(2025, 6, 2), code="2512300")],
]


def write_batches(spark, source, batches, schema, first=0):
    """Write each batch as one Parquet file in its own subfolder, in arrival order."""
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/batch{i:03d}")
    return source


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def stream_of(spark, source, name):
    """The files under ``source``, one per trigger, oldest first."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", "1")
        .parquet(source)
    )


def test_current_state_keeps_latest_change(spark, folder):
    source = write_batches(spark, f"{folder}/in", BATCHES, SCHEMAS["establishments"])
    query = streams.start_current_state(stream_of(spark, source, "establishments"), f"{folder}/table", f"{folder}/ck")
    query.awaitTermination()
    got = {r.est_id: r.situacao for r in streams.read_current_state(spark, f"{folder}/table").collect()}
    assert got == {1: "ATIVA", 2: "BAIXADA", 3: "ATIVA"}
    every = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMAS["establishments"])
    batch_answer = {r.est_id: r.situacao for r in establishments.current_state(every).collect()}
    assert got == batch_answer


def test_current_state_restart_neither_skips_nor_doubles(spark, folder):
    source = write_batches(spark, f"{folder}/in", BATCHES[:2], SCHEMAS["establishments"])
    streams.start_current_state(stream_of(spark, source, "establishments"), f"{folder}/table", f"{folder}/ck").awaitTermination()
    # More arrivals land in the same folder; the restarted stream reads only them.
    write_batches(spark, source, BATCHES[2:], SCHEMAS["establishments"], first=2)
    streams.start_current_state(stream_of(spark, source, "establishments"), f"{folder}/table", f"{folder}/ck").awaitTermination()
    got = streams.read_current_state(spark, f"{folder}/table").collect()
    assert sorted((r.est_id, r.situacao) for r in got) == [(1, "ATIVA"), (2, "BAIXADA"), (3, "ATIVA")]
    batches = spark.read.parquet(f"{folder}/table/changes").select("batch").distinct().count()
    assert batches == 3


def test_current_state_merges_its_log_and_survives_a_stopped_merge(spark, folder, monkeypatch):
    table, checkpoint = f"{folder}/table", f"{folder}/ck"
    arrivals = [
        [est(i % 3, f"state {i}", t(2025, 1, 1 + i), t(2025, 2, 1)), est(9, f"late {i}", t(2025, 1, 28 - i), t(2025, 2, 1))]
        for i in range(8)
    ]
    source = write_batches(spark, f"{folder}/in", arrivals, SCHEMAS["establishments"])

    def start():
        stream = stream_of(spark, source, "establishments")
        return streams.start_current_state(stream, table, checkpoint, merge_every=3)

    # The second merge stops after it has replaced the older snapshot's place with half its rows.
    whole = streams.read_current_state

    def stopped(session, table_dir):
        if streams._newest_merge(session, table_dir)[0] < 2:
            return whole(session, table_dir)
        whole(session, table_dir).limit(1).write.mode("overwrite").parquet(f"{table_dir}/snapshots/side=0")
        raise RuntimeError("stopped")

    monkeypatch.setattr(streams, "read_current_state", stopped)
    with pytest.raises(Exception, match="stopped"):
        start().awaitTermination()
    monkeypatch.undo()
    got = {r.est_id: r.situacao for r in streams.read_current_state(spark, table).collect()}
    assert got == {0: "state 3", 1: "state 4", 2: "state 5", 9: "late 0"}

    start().awaitTermination()
    got = {r.est_id: r.situacao for r in streams.read_current_state(spark, table).collect()}
    assert got == {0: "state 6", 1: "state 7", 2: "state 5", 9: "late 0"}
    assert streams._newest_merge(spark, table)[0] == 5  # so only two batches are left in the log


def test_stream_job_resumes_in_its_folder(spark, folder):
    arrivals = f"{folder}/establishments.parquet"
    spark.createDataFrame(BATCHES[0], SCHEMAS["establishments"]).write.parquet(arrivals)
    streams.establishment_stream_current(spark, folder, f"{folder}/out")
    spark.createDataFrame(BATCHES[1], SCHEMAS["establishments"]).write.mode("append").parquet(arrivals)
    got = streams.establishment_stream_current(spark, folder, f"{folder}/out").collect()
    assert sorted((r.est_id, r.situacao) for r in got) == [(1, "ATIVA"), (2, "BAIXADA"), (3, "ATIVA")]
    assert streams._newest_merge(spark, f"{folder}/out/table") == (-1, 0)


def test_stream_classification_appends_each_record_once(spark, folder):
    source = write_batches(spark, f"{folder}/in", BATCHES, SCHEMAS["establishments"])
    rules = spark.createDataFrame([("101", "Média Baixa"), ("251", "Alta"), ("251", "Média")], "cnae_grupo string, ocde_class string")
    streams.start_intensity(stream_of(spark, source, "establishments"), rules, f"{folder}/out", f"{folder}/ck").awaitTermination()
    # A second start after the stream caught up adds nothing.
    streams.start_intensity(stream_of(spark, source, "establishments"), rules, f"{folder}/out", f"{folder}/ck").awaitTermination()
    got = collections.Counter((r.est_id, r.ocde_class) for r in spark.read.parquet(f"{folder}/out").collect())
    every = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMAS["establishments"])
    expected = establishments.attach_intensity(establishments.with_clean_code(every), rules)
    assert got == collections.Counter((r.est_id, r.ocde_class) for r in expected.collect())


def flow(year, ncm, value, loaded):
    return (year, 1, ncm, "10", "105", "SP", "01", "0817600", "EXP", 1, 10, value, loaded)


TRADE_BATCHES = [
    [flow(2024, "01012100", 100, t(2024, 2, 1)), flow(2024, "1012100", 50, t(2024, 2, 1))],
    [flow(2024, "01012100", 100, t(2024, 2, 1)), flow(2025, "02020000", 7, t(2025, 2, 1))],
    [flow(2024, "02020000", 3, t(2025, 3, 1))],
]


def test_trade_totals_count_repeats_once_across_batches(spark, folder):
    source = write_batches(spark, f"{folder}/in", TRADE_BATCHES, SCHEMAS["trade_flows"])
    products = spark.createDataFrame([("01012100", "Alta"), ("02020000", None)], "ncm string, ocde_class string")
    streams.start_trade_totals(stream_of(spark, source, "trade_flows"), products, f"{folder}/table", f"{folder}/ck").awaitTermination()
    got = sorted((tuple(r) for r in streams.read_trade_totals(spark, f"{folder}/table").collect()), key=str)
    every = spark.createDataFrame([r for b in TRADE_BATCHES for r in b], SCHEMAS["trade_flows"])
    expected = trade.totals_by_intensity(
        trade.with_product_code(every.distinct()).join(products, "ncm", "left")
    ).collect()
    assert got == sorted((tuple(r) for r in expected), key=str)
    assert (2024, "EXP", "Alta", 150, 20, 2) in got
