"""Stages of the corpus pipeline over small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_of_each_near_duplicate_stays_whatever_the_ids(spark):
    """Missing ids, and different texts under one id, cost no document."""
    draw = random.Random(6)
    a, b, c, d, e = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (9, c), (None, d), (3, e), (2, e), (2, e)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(None, a), (None, b), (7, c), (7, d), (2, e)], key=str)


def test_labels_of_one_class_reject_nothing(spark, tmp_path):
    docs = spark.createDataFrame([(1, "you idiot"), (2, "a fine day"), (3, None)], "doc_id long, text string")
    spark.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3


def test_all_columns_survive_up_to_packing(spark, tmp_path, monkeypatch):
    """Columns with names that the operators use themselves reach the last stage as they were."""
    draw = random.Random(7)
    names = ("key", "epochs", "copy", "score", "ruled", "row_number", "number", "document", "size", "times", "target")
    rows = [(i, " ".join(f"w{draw.randrange(5000)}" for _ in range(30)) + (" idiot" if i % 5 == 0 else ""), "ab"[i % 2], *names) for i in range(60)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []

    def last(spark, docs, folder):
        seen.append(docs)
        return corpus_pipeline.pack_sequences(spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("sequence_packing", last)])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = seen[0].collect()
    assert kept and all(tuple(r[n] for n in names) == names for r in kept)
    assert sorted(r["doc_id"] for r in packed if r["piece"] == 0) == sorted(r["doc_id"] for r in kept)
    assert not any(r["doc_id"] % 5 == 0 for r in kept) and len({r["doc_id"] for r in kept}) == 48
