"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many virtual nodes on a ring of small arcs, and a row belongs to the next node
clockwise from its key's hash. A shard takes no more than its share of the rows; what is over goes on
clockwise to the next node whose shard has room. So shards are even, whatever the keys, while most
rows stay where they are when a shard is added.

Only the number of rows in each arc decides who goes where, and there are as many arcs as the ring
is given. Rows are numbered along the ring; each arc then hands out its numbers in runs.
"""

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.mapping import free_name
from flowguard.llm.ordering import number_rows

ARC_BITS = 14
NODES_PER_SHARD = 256
SHARDS = 16


def ring_nodes(shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> tuple[np.ndarray, np.ndarray]:
    """Arc and shard of every virtual node, clockwise. A shard's nodes do not depend on the others."""
    nodes = sorted((zlib.crc32(f"{shard}/{i}".encode()) >> (32 - ARC_BITS), shard)
                   for shard in range(shards) for i in range(nodes_per_shard))
    arcs, owners = zip(*nodes)
    return np.array(arcs), np.array(owners)


def share_out(counts: dict[int, int], shards: int) -> list[tuple[int, int, int]]:
    """(arc, rows, shard) for every run of rows that an arc gives to a shard.

    Each arc offers its rows to the node that follows it. When all have done so, what found no room
    moves on by one node, and so on. Shards end within one row of each other.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    arcs, owners = ring_nodes(shards)
    waiting = [(arc, count, int(np.searchsorted(arcs, arc))) for arc, count in sorted(counts.items())]
    runs = []
    while waiting:
        over = []
        for arc, count, node in waiting:
            shard = int(owners[node % len(owners)])
            taken = min(count, room[shard])
            room[shard] -= taken
            if taken:
                runs.append((arc, taken, shard))
            if count > taken:
                over.append((arc, count - taken, node + 1))
        waiting = over
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """All rows with their ``shard`` and their ``slot`` in it, gapless from 0.

    The rows are written once, in ring order, to the shared folder. Row counts of any two shards
    differ by one at most. A null key has a place on the ring like any other; rows with equal keys,
    however many, are split where a shard is full. Columns called ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    number, arc = free_name(rows, "ring_number"), free_name(rows, "ring_arc")
    ring = F.xxhash64(key)
    numbered = number_rows(rows, [ring], number).withColumn(arc, F.shiftright(ring, 64 - ARC_BITS) + (1 << (ARC_BITS - 1)))
    counts = {r[0]: r[1] for r in numbered.groupBy(arc).count().collect()}
    runs, first, slots = [], 0, [0] * shards
    for a, count, shard in sorted(share_out(counts, shards), key=lambda run: run[0]):
        runs.append((a, first, first + count, shard, slots[shard] - first))
        first, slots[shard] = first + count, slots[shard] + count
    # Runs end at an arc's end or where a shard is full, so the ring alone bounds the size of the plan.
    names = [free_name(rows, c) for c in ("run_arc", "run_first", "run_end", "shard", "shift")]
    plan = spark.createDataFrame(runs, ", ".join(f"{c} {'int' if c == 'shard' else 'long'}" for c in names))
    in_arc, begin, end, shard, shift = map(F.col, names)
    held = (F.col(arc) == in_arc) & (F.col(number) >= begin) & (F.col(number) < end)
    return numbered.join(F.broadcast(plan), held).select(*rows.columns, shard, (F.col(number) + shift).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text stored there."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return assign_shards(documents, "doc_id", SHARDS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
