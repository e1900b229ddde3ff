"""Session helpers: the shared output folder and size-checked movement of small tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("flowguard")

# Largest number of rows a lookup table may have before it is broadcast or collected.
# Lookups (vocabularies, model catalogs, scaling statistics) are bounded by the schema,
# not by the data; these limits turn a violated assumption into a clear error.
BROADCAST_ROW_LIMIT = 200_000
COLLECT_ROW_LIMIT = 200_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and lineage cuts.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared root for a named job output."""
    return "/".join([shared_root(spark), "flowguard", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return output_dir(spark, *parts, uuid.uuid4().hex)


def collect_bounded(df: DataFrame, limit: int = COLLECT_ROW_LIMIT, what: str = "table") -> list:
    """Collect a lookup table after proving it is small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


# Largest estimated size of a side hinted for broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (from file statistics; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_bounded(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup side whose estimated size is within ``limit``.

    The estimate is an upper bound derived from the scanned files; larger (or unknown) sides
    are returned unhinted, so the planner keeps a shuffle join (adaptive execution may still
    switch to a broadcast once it has measured the side).
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back from it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of an upserted table, oldest first; none if nothing was written yet."""
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = as_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(as_path(path)):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(as_path(path)))
    return [n for n in names if n.startswith("version-") and fs.exists(as_path(f"{path}/{n}/_SUCCESS"))]


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table kept by :func:`upsert_table`."""
    return spark.read.parquet(f"{path}/{_versions(spark, path)[-1]}")


def upsert_table(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Replace rows of the table at ``path`` whose ``key`` appears in ``df``; keep all other rows.

    The merged table is written beside the old one and counts only once it is complete, so a write
    that breaks off loses nothing. A table that cannot be read fails the job and stays as it is.
    Old versions stay for readers that still use them.
    """
    versions = _versions(df.sparkSession, path)
    merged, number = df, 1
    if versions:
        old = read_upserted(df.sparkSession, path)
        merged = old.join(df.select(*key).distinct(), key, "left_anti").unionByName(df, allowMissingColumns=True)
        number = int(versions[-1].split("-")[1]) + 1
    return write_table(merged, f"{path}/version-{number:08d}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def file_stamp(spark: SparkSession, path: str) -> tuple:
    """(path, total size, latest modification time) of a file or folder; a cache key that
    changes whenever the data at ``path`` is rewritten."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jpath)
    status = fs.getFileStatus(jpath)
    latest = status.getModificationTime()
    if status.isDirectory():
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            latest = max(latest, it.next().getModificationTime())
    return (str(fs.makeQualified(jpath)), int(summary.getLength()), int(latest))
