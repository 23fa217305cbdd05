"""Structured Streaming versions of the registry and trade jobs.

Each stream keeps its progress in a checkpoint folder, so a restart after a
stop resumes at the first batch not committed, and each sink is idempotent
per batch: a batch that is run again after a failure rewrites exactly the
output it wrote before, so no row is skipped or doubled.

* Current state: each batch's latest change per establishment goes to a short
  change log, which is merged into a snapshot every few batches. The table is
  the latest row per establishment of the newest snapshot and the changes
  since, so a late record (an older change arriving after a newer one) never
  replaces the newer row. Two snapshots take turns and changes reuse a fixed
  number of places, so the table does not grow with its history.
* Intensity: a stream-static join with the published group rule table,
  appended through the exactly-once Parquet file sink.
* Trade totals: records are kept by the day they were loaded. Exact repeats
  share their load time, so they always fall on the same day, and a batch only
  needs to count the days it touches anew. Records may arrive in any order and
  however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from codebridge.operators.joins import lookup_join
from codebridge.operators.state import latest_per_key
from codebridge.plans import establishments, trade
from codebridge.plans.derived import Built
from codebridge.sources.tables import SCHEMAS
from codebridge.workspace import new_run_folder

CHANGES = "changes"
SNAPSHOTS = "snapshots"
MERGES = "merges"
RECORDS = "records"
# Places for the changes of batches. A merge takes at most half of them, so that
# readers of the snapshot before it still find the changes they need.
CHANGE_PLACES = 64
# Most files of one batch, so that a long backlog is taken in portions.
BATCH_FILES = 1000
TOTALS_KEYS = ("co_ano", "fluxo", "ocde_class")


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = BATCH_FILES) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet`` with its declared schema.

    The table may be one file or a folder of part files. The file stream
    source accepts only folders or glob patterns, so the path is given as a
    glob (a one-character class) that matches exactly the table's name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _start(
    df: DataFrame,
    checkpoint: str,
    mode: str,
    batch_writer=None,
    path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if batch_writer is not None:
        return writer.foreachBatch(batch_writer).start()
    return writer.format("parquet").start(path)


def _log_writer(table_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The same batch id always carries the same rows, so a rerun of a
        # failed batch replaces its own earlier attempt and nothing else.
        batch.write.mode("overwrite").parquet(f"{table_dir}/{CHANGES}/batch={batch_id}")

    return write_batch


def start_current_state(
    records: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, merge_every: int = 16
) -> StreamingQuery:
    """Keep the latest change per establishment from a stream of change records.

    The change log is merged into a snapshot every ``merge_every`` batches. The
    table belongs to its checkpoint: a new checkpoint needs a new table.
    """
    if not 1 <= merge_every <= CHANGE_PLACES // 2:
        raise ValueError(f"merge_every must be from 1 to {CHANGE_PLACES // 2}")
    spark = records.sparkSession

    def note_merge(upto: int, side: int) -> None:
        row = spark.range(1).select(F.lit(upto).cast("long").alias("upto"), F.lit(side).cast("int").alias("side"))
        row.coalesce(1).write.mode("append").parquet(f"{table_dir}/{MERGES}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, "est_id", "updated_at").withColumn("batch", F.lit(batch_id).cast("long"))
        latest.write.mode("overwrite").parquet(f"{table_dir}/{CHANGES}/place={batch_id % CHANGE_PLACES}")
        if batch_id == 0:
            note_merge(-1, 0)  # nothing is merged yet
        upto, side = _newest_merge(spark, table_dir)
        if batch_id - upto >= merge_every:
            # A snapshot counts once it is noted, so a stop during the write leaves the earlier one in force.
            read_current_state(spark, table_dir).write.mode("overwrite").parquet(f"{table_dir}/{SNAPSHOTS}/side={1 - side}")
            note_merge(batch_id, 1 - side)

    return _start(records, checkpoint, "append", write_batch, available_now=available_now)


def _newest_merge(spark: SparkSession, table_dir: str) -> tuple[int, int]:
    """The last batch in the newest complete snapshot (-1: there is none), and the snapshot's side."""
    merges = spark.read.schema("upto long, side int").parquet(f"{table_dir}/{MERGES}")
    return tuple(merges.agg(F.max(F.struct("upto", "side")).alias("newest")).select("newest.*").first())


def read_current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-state table: the latest row per establishment of the newest snapshot and the changes since."""
    schema = SCHEMAS["establishments"]
    upto, side = _newest_merge(spark, table_dir)
    changes = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(f"{table_dir}/{CHANGES}")
    rows = changes.where(F.col("batch") > upto).select(*schema.fieldNames())
    if upto >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{table_dir}/{SNAPSHOTS}/side={side}"))
    return latest_per_key(rows, "est_id", "updated_at")


def start_intensity(
    records: DataFrame, rule_table: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving record with its group's intensity classes."""
    classified = establishments.attach_intensity(establishments.with_clean_code(records), rule_table)
    rows = classified.select("est_id", "updated_at", "cnae_grupo", "ocde_class")
    return _start(rows, checkpoint, "append", path=out_dir, available_now=available_now)


def start_trade_totals(
    records: DataFrame, product_classes: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Value, weight and row totals per load day, year, flow and intensity class.

    ``product_classes`` is the static (ncm, ocde_class) table. Exact repeats
    count once, whichever batches they arrive in.
    """
    spark, columns = records.sparkSession, records.columns
    load_day = F.coalesce(F.unix_date(F.to_date("loaded_at")), F.lit(-1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = f"{table_dir}/{RECORDS}/batch={batch_id}"
        # Sorted, so that later reads of a few days skip most of each file.
        batch.withColumn("load_day", load_day).sortWithinPartitions("load_day").write.mode("overwrite").parquet(landed)
        # One number for each day that the batch has records of.
        days = [row[0] for row in spark.read.schema("load_day int").parquet(landed).distinct().collect()]
        kept = spark.read.schema(f"{records_ddl}, load_day int, batch long").parquet(f"{table_dir}/{RECORDS}")
        unique = kept.where((F.col("batch") <= batch_id) & F.col("load_day").isin(days)).select(*columns, "load_day").distinct()
        classified = lookup_join(trade.with_product_code(unique), product_classes, "ncm", null_safe=False)
        totals = classified.groupBy("load_day", *TOTALS_KEYS).agg(
            F.sum("vl_fob").alias("vl_fob_total"), F.sum("kg_liquido").alias("kg_total"), F.count(F.lit(1)).alias("n_rows")
        )
        _log_writer(table_dir)(totals, batch_id)

    records_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.schema)
    return _start(records, checkpoint, "append", write_batch, available_now=available_now)


def read_trade_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals table: the sum over load days of each day's latest count.

    A day's records only grow, so its latest batch has every group of it.
    """
    log = spark.read.parquet(f"{table_dir}/{CHANGES}")
    measures = ("vl_fob_total", "kg_total", "n_rows")
    latest = log.groupBy("load_day", *TOTALS_KEYS).agg(F.max(F.struct("batch", *measures)).alias("__t"))
    return latest.groupBy(*TOTALS_KEYS).agg(*[F.sum(f"__t.{m}").alias(m) for m in measures])


# Runnable stream jobs over a data folder -------------------------------------------
#
# Each keeps its table and progress in ``out_dir``, and a later run with the same folder
# resumes there. Without it, a run starts anew in a fresh folder.


def establishment_stream_current(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change records into the current-state table, then return that table."""
    folder = out_dir or new_run_folder(spark, "establishment_stream_current")
    records = read_table_stream(spark, base_dir, "establishments")
    start_current_state(records, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return read_current_state(spark, f"{folder}/table")


def establishment_stream_intensity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify the change records as they arrive; return the appended output."""
    folder = out_dir or new_run_folder(spark, "establishment_stream_intensity")
    built = Built(spark, base_dir)
    rules = built.small("rule_table").select("cnae_grupo", "ocde_class")
    records = read_table_stream(spark, base_dir, "establishments")
    start_intensity(records, rules, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/out")


def trade_stream_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep trade totals by intensity class over the streamed loads; return the totals table."""
    folder = out_dir or new_run_folder(spark, "trade_stream_totals")
    built = Built(spark, base_dir)
    products = built.small("product_intensity").select("ncm", "ocde_class")
    records = read_table_stream(spark, base_dir, "trade_flows")
    start_trade_totals(records, products, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return read_trade_totals(spark, f"{folder}/table")
