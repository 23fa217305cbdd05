"""Laws the jobs' results obey on whole tables, checked on the data set with odd rows."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from codebridge import jobs
from codebridge.plans import establishments
from codebridge.plans.derived import Built
from codebridge.sources.sinks import PASSED, QUARANTINED, read_outcome, write_split


def test_quarantined_plus_passing_rows_equal_the_input(spark, odd, tmp_path):
    b = Built(spark, odd)
    checked = establishments.main_code_reason(b.t.establishments, b.small("subclasses"))
    root = str(tmp_path / "split")
    write_split(checked, "reason", root)
    passed = read_outcome(spark, root, PASSED, checked.schema).drop("reason")
    quarantined = read_outcome(spark, root, QUARANTINED, checked.schema).drop("reason")
    source = collections.Counter(map(tuple, b.t.establishments.collect()))
    assert collections.Counter(map(tuple, passed.unionByName(quarantined).collect())) == source


def test_code_counts_sum_to_squared_group_sizes(spark, odd):
    rows = jobs.code_row_counts(spark, odd)
    total = rows.agg(F.sum("n_same_code")).first()[0]
    sizes = rows.groupBy("cnae").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert total == sizes


def test_each_filled_level_extends_the_previous(spark, odd):
    rows = jobs.establishment_code_levels(spark, odd).collect()
    for r in rows:
        filled = [v for v in (r.cnae_divisao, r.cnae_grupo, r.cnae_classe, r.cnae_subclasse) if v is not None]
        assert all(b.startswith(a) for a, b in zip(filled, filled[1:]))


def test_secondary_items_follow_the_commas(spark, odd):
    items = jobs.secondary_activity_rows(spark, odd).groupBy("est_id", "updated_at").count()
    lists = Built(spark, odd).t.establishments.where(F.col("cnae_secundaria").isNotNull())
    commas = lists.select("est_id", "updated_at", F.size(F.split("cnae_secundaria", ",")).alias("n_items"))
    expected = commas.groupBy("est_id", "updated_at").agg(F.sum("n_items").alias("n_items"))
    joined = expected.join(items, ["est_id", "updated_at"], "left")
    assert joined.where(F.col("count").isNull() | (F.col("count") != F.col("n_items"))).count() == 0


def test_fanout_counts_explain_the_crosswalk_size(spark, odd):
    total = jobs.crosswalk_fanout_counts(spark, odd).agg(F.sum("n_out")).first()[0]
    assert total == jobs.vertical_crosswalk(spark, odd).count()


def test_accent_folding_keeps_length(spark, odd):
    rows = jobs.label_accent_fold(spark, odd).where(F.col("descr_cnae").isNotNull())
    assert rows.where(F.length("descr_cnae") != F.length("descr_ascii")).count() == 0
    assert rows.where(F.col("descr_ascii").rlike("[ÁÂÃÇÉÊÍÓÔÕÚáâãçéêíóôõú]")).count() == 0


def test_current_state_has_one_row_per_establishment(spark, odd):
    current = jobs.establishment_current_state(spark, odd)
    assert current.count() == current.select("est_id").distinct().count()
    latest = Built(spark, odd).t.establishments.groupBy("est_id").agg(F.max("updated_at").alias("m"))
    assert current.join(latest, "est_id").where(F.col("updated_at") != F.col("m")).count() == 0
