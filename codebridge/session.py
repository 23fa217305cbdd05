"""Spark session settings suited to the crosswalk and record jobs.

Adaptive execution re-plans joins and shuffle partitions from real sizes at
run time: it turns a sort-merge join into a broadcast join when one side
proves small, coalesces small shuffle partitions and splits skewed ones.
The broadcast bound is stated explicitly: code tables the jobs write and read
back are broadcast only while their size on disk is under it, and joined by
sort-merge beyond it. Timestamps are read and written in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "codebridge", **settings: str) -> SparkSession:
    """Create or reuse a session with the settings above plus ``settings``.

    Keyword names use ``__`` for dots: ``sql__shuffle__partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in settings.items():
        builder = builder.config("spark." + key.replace("__", "."), value)
    return builder.getOrCreate()
