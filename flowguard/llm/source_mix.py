"""Mixing sources to target weights by Pfair scheduling.

The rows of each source are cut into blocks, and time into slots of one block. In an ideal mix all
sources flow at once, each at its weight, and when one runs out the others share its weight. A block may
start in the slot in which it starts to flow there, and must be done by the end of the slot in which it
has flowed. In each slot, the released block with the earliest deadline goes next. Every prefix of the
mix then has each source within one block of its target, however long the mix is.

Sources with equal numbers of rows and equal weights have the same releases and deadlines. They are
scheduled as one class, so the schedule needs the sizes that occur, not a list of all sources.
"""

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.mapping import free_name
from flowguard.llm.ordering import number_rows

BLOCK_ROWS = 64
#: Without targets, weights follow the sources' row counts to this power, which lifts small sources.
TEMPER = 0.7
#: Sources or blocks up to which their table is sent to every task instead of shuffling the rows.
BROADCAST_ROWS = 1_000_000
_ROUNDING = 1e-6


def windows(sources, blocks, weights):
    """(release, deadline, first item, items) of the k-th blocks of each class, by release.

    A class has so many ``sources`` of so many ``blocks`` and such a weight each. Its items are numbered
    after those of the classes before it, the first blocks of all its sources first.
    """
    ends = blocks / weights
    order = np.argsort(ends)
    flowing = np.append(np.cumsum((sources * weights)[order][::-1])[::-1][1:], 0)
    times = np.append(0, np.cumsum((sources * blocks)[order]) + ends[order] * flowing)
    ends = np.append(0, ends[order])
    owner = np.repeat(np.arange(len(blocks)), blocks)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    release = np.floor(np.interp(k / weights[owner], ends, times) + _ROUNDING).astype(np.int64)
    deadline = np.ceil(np.interp((k + 1) / weights[owner], ends, times) - _ROUNDING).astype(np.int64)
    items = sources[owner]
    first = np.cumsum(items) - items
    order = np.lexsort((deadline, release))
    for at in range(0, len(order), 1 << 16):
        part = order[at : at + (1 << 16)]
        yield from zip(release[part].tolist(), deadline[part].tolist(), first[part].tolist(), items[part].tolist())


def schedule(sources, blocks, weights) -> pa.Table:
    """Runs of items that go in consecutive slots: (item, slot, length). Classes and items as in ``windows``."""
    waiting = windows(*map(np.asarray, (sources, blocks, weights)))
    runs, ready, slot, coming = (array("q"), array("q"), array("q")), [], 0, next(waiting, None)
    while ready or coming:
        while coming and (coming[0] <= slot or not ready):
            heapq.heappush(ready, coming[1:])
            coming = next(waiting, None)
        deadline, item, left = heapq.heappop(ready)
        length = min(left, coming[0] - slot) if coming else left
        for column, value in zip(runs, (item, slot, length)):
            column.append(value)
        slot += length
        if length < left:
            heapq.heappush(ready, (deadline, item + length, left - length))
    return pa.table([pa.array(np.array(column, np.int64)) for column in runs], ["item", "slot", "length"])


def _sent(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def mix_sources(rows: DataFrame, source: str = "source", key: str = "doc_id", weights: dict | None = None,
                block_rows: int = BLOCK_ROWS, into: str = "mix_slot") -> DataFrame:
    """All rows with the slot of their block in the mix, in ``into``; sort by it to get the mix.

    Rows stand in a source in the order of a hash of ``key``. A null source is a source of its own.
    ``weights`` needs a positive number for each source; without it, weights follow from row counts.
    Repeated rows all stay; a source's last block may have fewer rows. An existing column ``into`` is replaced.
    """
    spark, rows = rows.sparkSession, rows.drop(into)
    number, of, first_row, n_rows, weight, place, step, item, slot = (
        free_name(rows, c) for c in ("source_number", "of", "first_row", "n_rows", "weight", "place", "step", "item", "slot"))
    numbered = number_rows(rows, [source, F.xxhash64(key)], number)
    found = numbered.groupBy(F.col(source).alias(of)).agg(F.min(number).alias(first_row), F.count("*").alias(n_rows))
    if weights:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"given {rows.schema[source].dataType.simpleString()}, {weight} double")
        found = found.join(given, F.col(of).eqNullSafe(F.col("given")), "left").drop("given")
    else:
        found = found.withColumn(weight, F.pow(n_rows, F.lit(TEMPER)))
    found = number_rows(found, [n_rows, weight, of], place)
    classes = found.groupBy(n_rows, weight).agg(F.count("*"), F.min(place)).orderBy(F.min(place)).collect()
    if any(w is None or not w > 0 for _, w, _, _ in classes):
        raise ValueError("every source needs a positive weight")
    sizes, shares, members, firsts = np.array(classes, float).reshape(-1, 4).T
    members, blocks = members.astype(np.int64), -(-sizes.astype(np.int64) // block_rows)
    # A source's first item is its place in its class after the items of the classes before.
    shifts = np.cumsum(members * blocks) - members * blocks - firsts.astype(np.int64)
    steps = spark.createDataFrame(list(zip(sizes.astype(int).tolist(), shares.tolist(), members.tolist(), shifts.tolist())),
                                  "size long, share double, members long, shift long")
    placed = found.join(F.broadcast(steps), (F.col(n_rows) == F.col("size")) & (F.col(weight) == F.col("share"))) \
        .select(of, first_row, (F.col(place) + F.col("shift")).alias(item), F.col("members").alias(step))
    runs = spark.createDataFrame(schedule(members, blocks, shares))
    slots = runs.select("item", "slot", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("k")) \
        .select((F.col("item") + F.col("k")).alias(place), (F.col("slot") + F.col("k")).alias(slot))
    block = F.floor((F.col(number) - F.col(first_row)) / block_rows)
    return numbered.join(_sent(placed, members.sum()), F.col(source).eqNullSafe(F.col(of))) \
        .withColumn(item, F.col(item) + block * F.col(step)) \
        .join(_sent(slots, (members * blocks).sum()), F.col(item) == F.col(place)) \
        .select(*rows.columns, F.col(slot).alias(into))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Slot of every document in the mix of all sources."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mix_sources(documents)


def in_mixed_order(documents: DataFrame, source: str = "source", key: str = "doc_id", into: str | None = None) -> DataFrame:
    """All documents, sorted into the mix: files written from it hold consecutive parts, each on target.

    Spark may read those files in another order. ``into`` names a column to keep the slots in, by which
    the mix can be sorted again.
    """
    slot = into or free_name(documents, "mix_slot")
    mixed = mix_sources(documents, source, key, into=slot)
    kept = [*documents.drop(slot).columns, slot] if into else documents.columns
    return mixed.repartitionByRange(slot, F.xxhash64(key)).sortWithinPartitions(slot, F.xxhash64(key)).select(*kept)
