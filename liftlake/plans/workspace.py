"""Where jobs write their tables when no output folder is given.

Jobs that land or publish data write under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is unset in a local
session is a private folder created and set as the checkpoint folder; on a
cluster it must be set, as executors cannot read one another's local disks.
Every run takes a new sub-folder, so runs never overwrite one another.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Folders of the tables that ``pin`` has written in this process.
_pinned: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new private folder only when unset in a local session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="liftlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/liftlake/{job}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame, name: str = "pinned", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back, cutting its lineage.

    For an input that a job reads in several branches: Spark does not reuse a
    sub-plan whose branches prune different columns, so without this each branch
    would scan and parse the raw change log again.  One pass writes the table;
    each branch then reads only its columns (and, with ``partition_by``, only its
    partitions), and the join planner sees the real size.  The table lives on the
    shared folder, so losing an executor loses nothing.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    # Rebalanced on the partition column before a partitioned write, so each folder gets
    # a few files of the advisory size: adaptive execution splits a hot value over many
    # tasks and packs small ones together, instead of every scan task writing a file
    # into every folder.
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
    _pinned.append(path)
    writer.parquet(path)
    # Read under the written schema: a partitioned write of no rows leaves no files to infer it from.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def pins_removed_after(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that jobs pin inside the block when it ends.

    Results are lazy and read these tables, so use them (write or collect them) inside the block.
    """
    before = len(_pinned)
    try:
        yield
    finally:
        for path in _pinned[before:]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        del _pinned[before:]
