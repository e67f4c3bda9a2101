"""Spark session settings and the shared work folder.

Jobs that materialize intermediate tables or write outputs do so under the
folder the cluster names in ``spark.checkpoint.dir``.  A session without one
gets a fresh folder only when :func:`ensure_work_dir` is asked to create it
(local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC instants, ANSI arithmetic, adaptive
#: execution with skew-join splitting and partition coalescing.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Long texts: few of them go to Python at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "chartlake", extra: dict | None = None,
                  driver_memory: str = "8g", local_work_dir: bool = True) -> SparkSession:
    """Create (or reuse) a local session with :data:`SESSION_CONF` applied.

    With ``local_work_dir`` a fresh local folder becomes the shared work
    folder when the session names none (local runs only; a cluster names its
    own shared folder in ``spark.checkpoint.dir``).
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    if local_work_dir:
        ensure_work_dir(spark, create=True)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)


def ensure_work_dir(spark: SparkSession, create: bool = False) -> str:
    """Return the shared work folder; optionally set a local one when unset.

    On a cluster the folder comes from ``spark.checkpoint.dir``.  With
    ``create=True`` and no such setting (local runs, tests) a new folder is
    made under the system temporary directory and registered as the
    session's checkpoint folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not create:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="chartlake-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared work folder for one job run."""
    base = ensure_work_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


#: Folders that the innermost :func:`temporary_tables` block will delete.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that :func:`materialize`
    stored inside it.  Results must be written before the block ends."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            remove_own_folder(spark, path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists in the store that ``path`` names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str, keep: bool = False, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    With ``keep`` the table outlives a :func:`temporary_tables` block.  ``group_rows`` is
    for very long rows: a task writes and reads at most so many at once, however many
    its file has.

    Cuts the lineage where a result is reused by several later plans: it is
    computed once, survives the loss of executors, and its stored size lets
    adaptive execution choose joins from real statistics.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    if _temporary.get() is not None and not keep:
        _temporary.get().append(path)
    writer = df.write.mode("error")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for APIs that need a plain local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
