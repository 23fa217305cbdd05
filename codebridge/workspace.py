"""Where jobs keep the tables, checkpoints and stream state they write.

The folder comes from the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for checkpoints, so every executor can reach what a
job writes and a lost executor's work can be recomputed from it. Only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Temporary folders given to local sessions that name no checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}
# Folders handed out by this process, in order.
_MADE: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="codebridge-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared checkpoint folder."""
    _MADE.append(f"{checkpoint_root(spark)}/codebridge/{label}-{uuid.uuid4().hex[:12]}")
    return _MADE[-1]


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that jobs started within this block made under the checkpoint folder.

    Results read from there must have been used by its end; what a job
    published to a folder of its caller's stays.
    """
    before = len(_MADE)
    try:
        yield
    finally:
        for folder in _MADE[before:]:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del _MADE[before:]
