"""Seeded shuffles with exact global positions, without sending a group to one task.

A row's place in a shuffled order is the rank of a seeded 64-bit hash of its key. Ranks are
made exact and distributed in three steps: the hash's leading bits pick a bucket (buckets are
ordered like the hash), a small per-bucket count table gives each bucket its running offset,
and ``row_number`` inside a bucket adds the rest. The number of buckets grows with the
largest group, so a group holding a third of all rows is still split across many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.session import broadcast_bounded


# Rows a single (group, bucket) window may hold before more bucket bits are used.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_BITS = 20


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and key columns; the same seed gives the same order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def bucket_bits(largest_group: int) -> int:
    if largest_group <= ROWS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(largest_group / ROWS_PER_BUCKET)) + 1)


def global_rank(df: DataFrame, groups: list[str], order: str, ties: list[str],
                bits: int | None = None, rank_col: str = "rank") -> DataFrame:
    """1-based rank of each row within ``groups`` by (``order``, *``ties``).

    ``order`` must be a bigint column (a seeded hash). Rows keep all their columns.
    """
    bucket = "__bucket"
    if bits == 0 and groups:
        # Every group fits one window partition: no offsets needed.
        w = Window.partitionBy(*groups).orderBy(order, *ties)
        return df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    if bits is None:
        sizes = df.groupBy(*groups).count() if groups else df.groupBy().count()
        largest = sizes.agg(F.max("count")).first()[0] or 0
        bits = bucket_bits(int(largest))
    with_bucket = df.withColumn(bucket, F.shiftright(F.col(order), 64 - bits) if bits else F.lit(0))
    counts = with_bucket.groupBy(*groups, bucket).agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w_off), F.lit(0))) \
        .drop("__n")
    w_row = Window.partitionBy(*groups, bucket).orderBy(order, *ties)
    ranked = (with_bucket.join(broadcast_bounded(offsets), [*groups, bucket])
              .withColumn(rank_col, F.col("__offset") + F.row_number().over(w_row))
              .drop(bucket, "__offset"))
    return ranked
