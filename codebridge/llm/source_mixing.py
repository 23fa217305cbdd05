"""Mixing documents from several sources to target weights.

Each source gets a target number of words. A source whose target exceeds its
own size is first taken whole, as complete epochs; the rest of the target is
filled by Efraimidis-Spirakis sampling: each document draws an exponential key
divided by its quality weight, documents are taken in the order of their keys,
and a running sum of words stops at the target.

The order within a source is never sorted in one task. Keys fall into bins of
about ``BIN_ROWS`` documents, whatever their quality weights; bins are summed
first, and documents are summed within their bin. The outcome for a source is
one cut-off key, so documents are marked as taken without moving their texts.
Equal rows draw equal keys and are counted as one; if the cut-off falls on
them, each copy is taken or left by a draw of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codebridge.llm.staging import stage

SPACE = r"\x20\x09-\x0D"
BIN_ROWS = 2000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def clean_share(text: Column, words: Column) -> Column:
    """Quality weight from 0.05 to 1: the share of a text's words not marred by symbols."""
    marred = F.coalesce(F.regexp_count(text, F.lit(rf"[#$%&*|<>{{}}=\\^~_]+")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - marred / F.greatest(words, F.lit(1)))


def _uniform(*columns: str | Column) -> Column:
    """A number between 0 and 1 that depends on the columns alone."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _draw(quality: Column | None, seed: int) -> Column:
    """A document's ``size``, quality ``weight`` and ``key``, the same in every run."""
    size = word_count(F.col("text"))
    weight = clean_share(F.col("text"), size) if quality is None else quality.cast("double")
    weight = F.when((weight > 0) & (weight < float("inf")), weight).otherwise(1e-9)
    return F.struct(size.alias("size"), weight.alias("weight"), (-F.log(_uniform("doc_id", "text", F.lit(seed))) / weight).alias("key"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``, one row a source.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words; none gets more than ``most_epochs`` times
    its size, and what is left over goes to the others by weight.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight.cast("double")).withColumn("most", most_epochs * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight as the level rises.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, later = (by_limit.rowsBetween(*x) for x in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
    words = share * F.sum("source_size").over(Window.partitionBy())
    left = words - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(later))
    # The first source below its limit sets the level for all others that are.
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.row_number().over(by_limit), "level"))
    level = F.coalesce(F.min(free).over(Window.partitionBy())["level"], F.lit(float("inf")))
    return levels.withColumn("target", F.least("most", level * F.col("weight"))).select("source", "source_size", "target")


def _share_below(key: str, levels: str) -> Column:
    """The part of a source's documents expected to draw a smaller key, given how common each quality weight is."""
    part = F.aggregate(levels, F.lit(0.0), lambda sum_, x: sum_ + x["part"] * (1 - F.exp(-x["weight"] * F.col(key))))
    return F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0))


def _cut_offs(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, epochs, last_key, last_part`` of each source.

    After the complete epochs, documents with keys below ``last_key`` are taken
    once more, and the part ``last_part`` of the copies that have this key.
    """
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int")
    wanted = targets.withColumn("epochs", epochs)
    wanted = stage(wanted.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing-targets")
    # Weights are rounded to a few levels, which only bends the bins a little.
    level = F.exp(F.round(F.log("weight") * 4) / 4)
    levels = drawn.groupBy("source", level.alias("weight")).agg(F.count("*").alias("n"))
    levels = levels.groupBy("source").agg(F.sum("n").alias("n_docs"), F.collect_list(F.struct("weight", "n")).alias("levels"))
    parts = F.transform("levels", lambda x: F.struct(x["weight"].alias("weight"), (x["n"] / F.col("n_docs")).alias("part")))
    levels = stage(levels.select(F.col("source").alias("s"), F.ceil(F.col("n_docs") / BIN_ROWS).alias("bins"), parts.alias("levels")), "mixing-levels")
    binned = drawn.join(levels, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "key", "size", "copies", F.floor(_share_below("key", "levels") * F.col("bins")).alias("bin")
    )
    words = F.col("size") * F.col("copies")
    bins = binned.groupBy("source", "bin").agg(F.sum(words).alias("words"))
    lower = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(F.col("source").alias("s"), F.col("bin").alias("b"), F.coalesce(F.sum("words").over(lower), F.lit(0)).alias("before"))
    bins = stage(bins.join(wanted.select(F.col("source").alias("t"), "rest"), F.col("s").eqNullSafe(F.col("t"))).drop("t"), "mixing-bins")
    within = Window.partitionBy("source", "bin").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = binned.join(bins, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    left = F.col("rest") - (F.col("before") + F.sum(words).over(within) - words)
    # A copy is taken if more than half of it lies within the target.
    fitting = F.when(F.col("size") > 0, F.floor(left / F.col("size") + 0.5)).when(left >= 0, F.col("copies")).otherwise(0)
    taken = summed.where("rest > 0").select("source", "key", (F.least(fitting, F.col("copies")) / F.col("copies")).alias("part"))
    last = taken.where("part > 0").groupBy(F.col("source").alias("s")).agg(F.max(F.struct("key", "part")).alias("last"))
    found = wanted.join(last, wanted.source.eqNullSafe(last.s), "left")
    return stage(found.select("source", "source_size", "target", "epochs", F.col("last.key").alias("last_key"), F.col("last.part").alias("last_part")), "mixing-cut-offs")


def _free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns."""
    while name in {c.lower() for c in df.columns}:
        name += "_"
    return name


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2,
    seed: int = 42,
    quality: Column | None = None,
) -> DataFrame:
    """Add ``size, source_size, target, times`` to every row of ``docs`` (``doc_id, text, source``).

    ``times`` says how often the mix takes the document: the source's complete
    epochs, plus one if it is drawn for the rest. ``quality`` is each
    document's weight in that draw, by default the share of its words without
    symbols; rows where it is null or not positive come last. Null and blank
    texts have size 0 and may be taken. A null source is a source of its own.
    Of repeated rows at the end of the draw, about as many are taken as the
    target leaves room for. Columns of these names in ``docs`` are replaced;
    others are kept, whatever their names.
    """
    made = ("size", "source_size", "target", "times")
    draw = _draw(quality, seed)
    named = docs.withColumn(drawn_name := _free_name(docs, "mixing_draw"), draw)
    drawn = named.select("source", f"{drawn_name}.*").groupBy("source", "key", "size", "weight").agg(F.count("*").alias("copies"))
    drawn = stage(drawn, "mixing-draws")
    sizes = stage(drawn.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size")), "source-sizes")
    cut_offs = _cut_offs(drawn, source_targets(sizes, weights, share, most_epochs))
    cut_name = _free_name(named, "mixing_cut")
    cuts = cut_offs.select(F.struct(*cut_offs.columns).alias(cut_name))
    kept = [c for c in docs.columns if c.lower() not in made]
    marked = named.select(*kept, drawn_name).join(cuts, F.col("source").eqNullSafe(F.col(f"{cut_name}.source")))
    key, last = F.col(f"{drawn_name}.key"), F.col(f"{cut_name}.last_key")
    # Only copies may be taken in part; they need a number each to be told apart.
    some = _uniform(F.monotonically_increasing_id(), F.lit(seed)) < F.col(f"{cut_name}.last_part")
    once_more = F.coalesce((key < last) | ((key == last) & some), F.lit(False)).cast("int")
    return marked.select(
        *kept, F.col(f"{drawn_name}.size").alias("size"), *[F.col(f"{cut_name}.{c}").alias(c) for c in ("source_size", "target")],
        (F.col(f"{cut_name}.epochs") + once_more).alias("times"),
    )
