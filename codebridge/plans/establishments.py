"""Applying the crosswalk to establishment registry records.

The registry is the large table. Every classification it is matched with is
a small code table, so each lookup is a hash join whose small side Spark
broadcasts (by its own size estimate, re-checked at run time by adaptive
execution) and the records are never shuffled for a lookup. Aggregates
combine partially on each partition first, so a code holding a large share
of the records does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codebridge.functions.text import digits_only, prefix_if_long, split_list
from codebridge.operators.counts import with_group_count
from codebridge.operators.hierarchy import posexplode_list
from codebridge.operators.joins import lookup_join, mark_membership
from codebridge.operators.state import latest_per_key
from codebridge.plans.classification import COMMA_SEPARATOR

# Widths of the registry code levels: division, group, class, class with its
# check digit, and subclass.
DIVISION, GROUP, CLASS, CLASS_WITH_CHECK, SUBCLASS = 2, 3, 4, 5, 7


def with_clean_code(records: DataFrame, source: str = "cnae_fiscal", out: str = "cnae") -> DataFrame:
    """Add the typed activity code with every character outside 0-9 removed."""
    return records.withColumn(out, digits_only(source))


def current_state(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per establishment: its latest change by ``updated_at``, arrival order ignored.

    ``columns`` limits the result (and so the data shuffled) to the columns a
    consumer needs besides ``est_id`` and ``updated_at``. Changes equal in
    both keys are copies, so the projection never changes which change wins.
    """
    if columns is not None:
        records = records.select("est_id", "updated_at", *[c for c in columns if c not in ("est_id", "updated_at")])
    return latest_per_key(records, "est_id", "updated_at")


def code_digits(records: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Clean code of every record and whether it is a known subclass."""
    cleaned = with_clean_code(records)
    marked = mark_membership(cleaned, "cnae", subclasses, "cnae_subclasse", "known")
    return marked.select("est_id", "updated_at", "cnae_fiscal", "cnae", "known")


def code_levels(records: DataFrame) -> DataFrame:
    """Division, group, class and subclass prefixes of the clean code."""
    cleaned = with_clean_code(records)
    return cleaned.select(
        "est_id", "updated_at", "cnae",
        prefix_if_long("cnae", DIVISION).alias("cnae_divisao"),
        prefix_if_long("cnae", GROUP).alias("cnae_grupo"),
        prefix_if_long("cnae", CLASS).alias("cnae_classe"),
        prefix_if_long("cnae", SUBCLASS).alias("cnae_subclasse"),
    )


def code_row_counts(records: DataFrame, stage=None) -> DataFrame:
    """Every record with the number of records sharing its clean code (nulls one group).

    ``stage`` materializes the per-code counts before they are joined back
    (see ``with_group_count``); codes are few, so the join is a broadcast.
    """
    cleaned = with_clean_code(records).select("est_id", "updated_at", "cnae")
    return with_group_count(cleaned, "cnae", "n_same_code", stage=stage)


def main_code_reason(records: DataFrame, subclasses: DataFrame) -> DataFrame:
    """All record columns plus ``reason``: why the main code fails, null when it passes."""
    cleaned = with_clean_code(records, out="__cnae")
    marked = mark_membership(cleaned, "__cnae", subclasses, "cnae_subclasse", "__known")
    reason = (
        F.when(F.col("cnae_fiscal").isNull() | (F.col("__cnae") == ""), "missing")
        .when(F.length("__cnae") != SUBCLASS, "malformed")
        .when(~F.col("__known"), "unknown")
    )
    return marked.withColumn("reason", reason).select(*records.columns, "reason")


def secondary_activity_rows(records: DataFrame) -> DataFrame:
    """One row per item of each record's secondary code list, with its position."""
    exploded = posexplode_list(records, "cnae_secundaria", COMMA_SEPARATOR, "item_pos", "cnae")
    return exploded.select("est_id", "updated_at", "item_pos", "cnae")


def secondary_code_reason(records: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Secondary items with a code, and why each fails (null when it passes)."""
    items = secondary_activity_rows(records).where(F.col("cnae").isNotNull())
    cleaned = items.withColumn("__digits", digits_only("cnae"))
    marked = mark_membership(cleaned, "__digits", subclasses, "cnae_subclasse", "__known")
    reason = F.when(F.length("__digits") != SUBCLASS, "malformed").when(~F.col("__known"), "unknown")
    return marked.select("est_id", "updated_at", "item_pos", "cnae", reason.alias("reason"))


def attach_intensity(records: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Add ``cnae_grupo`` and the ``ocde_class`` of every rule-table row of that group.

    Expects a clean ``cnae`` column. A group with several rule-table rows
    repeats the record; a record with no match keeps one row with null.
    """
    grouped = records.withColumn("cnae_grupo", prefix_if_long("cnae", GROUP))
    return lookup_join(grouped, rule_table.select("cnae_grupo", "ocde_class"), "cnae_grupo", null_safe=False)


def attach_isic(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``cnae_classe5`` and every ISIC pair of that class (``isic``, ``isic_descr``)."""
    keyed = records.withColumn("cnae_classe5", prefix_if_long("cnae", CLASS_WITH_CHECK))
    return lookup_join(keyed, pairs.select("cnae", "isic", "isic_descr"), [("cnae_classe5", "cnae")], null_safe=False)


def attach_scnt_activity(records: DataFrame, scnt_rows: DataFrame) -> DataFrame:
    """Add the national-accounts activities of the most specific level the sheet lists.

    The class key (4 digits, check digit left out) is tried first, then the
    group and the division key. Which level exists is found by three lookups
    against the sheet's distinct codes, then one join fetches the activities.
    """
    codes = scnt_rows.select("cnae").where(F.col("cnae").isNotNull()).distinct()
    levels = (("classe", CLASS), ("grupo", GROUP), ("divisao", DIVISION))
    keyed = records.withColumns({f"__key_{name}": prefix_if_long("cnae", width) for name, width in levels})
    for name, _ in levels:
        keyed = mark_membership(keyed, f"__key_{name}", codes, "cnae", f"__has_{name}")
    match_key = F.when(F.col("__has_classe"), F.col("__key_classe"))
    scnt_level = F.when(F.col("__has_classe"), F.lit("classe"))
    for name in ("grupo", "divisao"):
        match_key = match_key.when(F.col(f"__has_{name}"), F.col(f"__key_{name}"))
        scnt_level = scnt_level.when(F.col(f"__has_{name}"), F.lit(name))
    chosen = keyed.withColumns({"__match_key": match_key, "scnt_level": scnt_level})
    chosen = chosen.drop(*[f"__key_{n}" for n, _ in levels], *[f"__has_{n}" for n, _ in levels])
    activities = scnt_rows.select("cnae", "scnt_ativ", "scnt_ativ_obs")
    return lookup_join(chosen, activities, [("__match_key", "cnae")], null_safe=False).drop("__match_key")


def establishment_crosswalk(records: DataFrame, scnt_rows: DataFrame, pairs: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Every combination of a record's activities, ISIC pairs and intensity classes.

    The three lookups are chained on the same rows, so the fan-out is their
    product and no record identity or re-join is needed.
    """
    cleaned = with_clean_code(records)
    with_scnt = attach_scnt_activity(cleaned, scnt_rows)
    with_isic = attach_isic(with_scnt, pairs)
    with_class = attach_intensity(with_isic, rule_table)
    return with_class.select("est_id", "updated_at", "cnae", "scnt_ativ", "isic", "ocde_class")


def count_per_group(rows: DataFrame, keys: list[str], out: str = "n_establishments") -> DataFrame:
    """Rows per group; a null key value forms its own group.

    Used on a current state (one row per establishment) joined through
    distinct (code, class) pairs, where each establishment appears at most
    once per group, so the row count is the number of distinct
    establishments. Unlike a distinct count it is combined on each partition
    before the shuffle, which then carries one row per group, not one per
    establishment.
    """
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def activity_codes_by_role(current: DataFrame) -> DataFrame:
    """One row per activity code of each establishment: the main one and every secondary item."""
    code_type = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("code", T.StringType())]))
    main = F.array(F.struct(F.lit("main").alias("role"), F.col("cnae_fiscal").alias("code")))
    listed = F.col("cnae_secundaria")
    secondary = F.when(
        listed.isNotNull() & (listed != ""),
        F.transform(
            split_list(listed, COMMA_SEPARATOR),
            lambda x: F.struct(F.lit("secondary").alias("role"), x.alias("code")),
        ),
    )
    codes = F.concat(main, F.coalesce(secondary, F.array().cast(code_type)))
    return current.select("est_id", F.inline(codes)).withColumn("cnae", digits_only("code")).drop("code")


def secondary_intensity(current: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Every activity code (main and secondary) of each establishment with its group's classes.

    The group is the first three characters of the clean code; a code whose
    group the rule table lacks keeps one row with a null class.
    """
    codes = activity_codes_by_role(current).withColumn("__grupo", F.substring("cnae", 1, GROUP))
    classes = rule_table.select("cnae_grupo", "ocde_class")
    joined = lookup_join(codes, classes, [("__grupo", "cnae_grupo")], null_safe=False)
    return joined.select("est_id", "role", "cnae", "ocde_class")


def intensity_as_of(records: DataFrame, rule_classes: DataFrame, day: date) -> DataFrame:
    """Intensity classes of every establishment at the end of ``day`` in UTC, by its latest change until then."""
    end = datetime.combine(day + timedelta(days=1), time(), UTC)
    state = current_state(records.where(F.col("updated_at") < F.lit(end)), ("cnae_fiscal", "situacao"))
    classes = rule_classes.where(F.col("ocde_class").isNotNull())
    return attach_intensity(with_clean_code(state), classes).select("est_id", "updated_at", "situacao", "cnae_grupo", "ocde_class")


def activity_intensity_mix(current: DataFrame, rule_classes: DataFrame) -> DataFrame:
    """Share of each establishment's distinct activities in each intensity class.

    An activity whose group has several classes counts in equal parts under
    each; one without a class counts under null.
    """
    listed = F.coalesce(F.split("cnae_secundaria", ","), F.array().cast("array<string>"))
    codes = F.transform(F.concat(F.array("cnae_fiscal"), listed), lambda c: F.regexp_replace(c, "[^0-9]", ""))
    activities = F.array_distinct(F.filter(codes, lambda c: F.length(c) >= GROUP))
    rows = current.select("est_id", F.size(activities).cast("long").alias("n_activities"), F.explode_outer(activities).alias("cnae"))
    known = rule_classes.where(F.col("ocde_class").isNotNull())
    parts = known.join(known.groupBy("cnae_grupo").agg((1 / F.count(F.lit(1))).alias("part")), "cnae_grupo")
    joined = lookup_join(rows.withColumn("cnae_grupo", F.substring("cnae", 1, GROUP)), parts, "cnae_grupo", null_safe=False)
    mix = joined.groupBy("est_id", "ocde_class", "n_activities").agg(F.sum(F.coalesce("part", F.lit(1.0))).alias("parts"))
    share = F.when(F.col("n_activities") > 0, F.try_divide("parts", "n_activities"))
    return mix.select("est_id", "ocde_class", share.alias("share"), "n_activities")


def attach_aliases(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``cnae_grupo`` and the reporting aliases of every alias row of that group."""
    grouped = records.withColumn("cnae_grupo", prefix_if_long("cnae", GROUP))
    return lookup_join(grouped, aliases.select("cnae_grupo", "alias_1", "alias_2"), "cnae_grupo", null_safe=False)


def attach_missions(records: DataFrame, missions: DataFrame) -> DataFrame:
    """Add the policy ``missao`` of every mission row whose subclass equals the clean code."""
    return lookup_join(records, missions.select("cnae_subclasse", "missao"), [("cnae", "cnae_subclasse")], null_safe=False)


def distinct_ids_approx(
    rows: DataFrame, key: str, id_col: str = "est_id", out: str = "n_est_approx", rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct ids per ``key`` (HyperLogLog++, relative standard deviation ``rsd``).

    Each partition keeps a fixed-size sketch per key, so a key holding most
    of the rows costs no more memory than any other.
    """
    return rows.groupBy(key).agg(F.approx_count_distinct(id_col, rsd).alias(out))


def hot_code_share(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clean codes holding at least ``min_share`` of all records, with their exact share.

    Counts are aggregated per code first; the total is a scalar subquery over
    those counts, so no row is pulled to the driver.
    """
    counts = with_clean_code(records).groupBy("cnae").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    shares = counts.select("cnae", (F.col("n") / total).alias("share_approx"))
    return shares.where(F.col("share_approx") >= min_share)


def top_activity_codes(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent well-formed main subclasses, ranked; ties by code."""
    codes = with_clean_code(records).where(F.col("cnae").rlike(f"^[0-9]{{{SUBCLASS}}}$"))
    counts = codes.groupBy("cnae").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("cnae")).limit(k)
    # The window ranks the k rows left after the limit, nothing more.
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("cnae")))
    return top.select(rank.cast("int").alias("rank"), "cnae", "n_rows")


def utc_year(ts: str):
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(F.col(ts), F.current_timezone())).cast("int")
