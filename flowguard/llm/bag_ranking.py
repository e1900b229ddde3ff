"""Ranked word search that scores each distinct bag of words once.

Only a text's counts of the searched words and its length decide its scores. So every text is cut down to
the bag of words that any item asks for, and texts with equal bags and length terms form a class: hashed
together by the shuffle, then compared in full. Each class is scored once against all items, and its
members take their places by ascending key. A class never needs more members than an item returns.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.functions.shipping import ship_package
from flowguard.llm import spans
from flowguard.llm.mapping import with_text_column
from flowguard.session import run_dir, write_table

RESULTS = 50
#: Items searched for in one pass over the texts: at most so many, and with so many characters.
ITEMS, ITEM_CHARS = 500, 1_000_000
#: Percent by which a text's length counts against it.
LENGTH_SHARE = 50
CLASSES_AT_ONCE = 1000

#: Words are runs of ASCII letters and digits and of any characters beyond ASCII.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _word_hashes(data, offsets):
    data = spans.LOWER[data]
    starts, ends, bounds = spans.words(data, offsets, IS_BREAK)
    return spans.span_hashes(data, starts, ends), bounds


def _item_blocks(items):
    """Lists of items (id, text), each of bounded size, read one partition at a time."""
    block, chars = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == ITEMS or chars + len(row[1] or "") > ITEM_CHARS):
            yield block
            block, chars = [], 0
        block.append(tuple(row))
        chars += len(row[1] or "")
    if block:
        yield block


def _bags(documents, key, text, vocabulary):
    """``id``, the number of words ``n`` and ``bag``: place in the vocabulary and count of each word in it."""
    def prepare():
        def measure(data, offsets):
            hashes, bounds = _word_hashes(data, offsets)
            place = np.searchsorted(vocabulary, hashes)
            known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
            owner = np.searchsorted(bounds, known, "right") - 1
            pairs, counts = np.unique(owner * max(1, len(vocabulary)) + place[known], return_counts=True)
            owner, place = np.divmod(pairs, max(1, len(vocabulary)))
            ends = (np.searchsorted(owner, np.arange(len(bounds))) * 8).astype(np.int32)
            values = np.column_stack([place, counts]).astype("<i4")
            bags = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])
            return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), bags], ["n", "bag"])

        return measure

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return with_text_column(rows, "text", "found", "struct<n: long, bag: binary>", prepare, ["id"]).select("id", "found.*")


def _documents_with(bags, size):
    """For each word of the vocabulary, the number of texts that have it."""
    def count(batches):
        found = np.zeros(size, np.int64)
        for batch in batches:
            places = np.frombuffer(b"".join(batch["bag"].to_pylist()), "<i4")[::2]
            found += np.bincount(places, minlength=size)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["place", "n"])

    out = np.zeros(size, np.int64)
    for place, n in bags.select("bag").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        out[place] = n
    return out


def _best_members(scores, members, k):
    """The k best (score, id) of one item, from the scores of classes ordered by their first member."""
    top = np.argsort(-scores, kind="stable")[:k]
    top = top[scores[top] > 0]
    found = [(-score, member is None, member) for score, c in zip(scores[top].tolist(), top.tolist()) for member in members[c]]
    return [(-score, member) for score, _, member in sorted(found, key=lambda f: (f[0], f[1], f[2] if f[2] is not None else 0))[:k]]


def _ranked(documents, block, key, text, k):
    spark = documents.sparkSession
    _, data, offsets = next(spans.text_runs(pa.array([t for _, t in block], pa.string()), 1 << 62))
    hashes, bounds = _word_hashes(data, offsets)
    vocabulary = np.unique(hashes)
    asked = np.zeros((len(vocabulary), len(block)))
    asked[np.searchsorted(vocabulary, hashes), np.repeat(np.arange(len(block)), np.diff(bounds))] = 1
    bags = write_table(_bags(documents, key, text, vocabulary), run_dir(spark, "word_bags"))
    texts, words = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in _documents_with(bags, len(vocabulary)).tolist()], np.int64)
    # Sums of products below 2^53 are exact in floating point, which is many times faster.
    number = float if asked.sum(0).max() * max(weights.max(initial=1), 1) * 1_000_000 < 2**53 else np.int64
    asked = asked.astype(number)

    share = F.expr(f"{100 - LENGTH_SHARE} + (({LENGTH_SHARE} * n * {texts}L) div {words}L)")
    first = Window.partitionBy("m", "bag").orderBy(F.col("id").asc_nulls_last())
    classes = (bags.where(F.length("bag") > 0).select("id", share.alias("m"), "bag").withColumn("place", F.row_number().over(first))
               .where(F.col("place") <= k).groupBy("m", "bag").agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("members")))

    def score(batches):
        for batch in batches:
            members = [[m["id"] for m in row] for row in batch["members"].to_pylist()]
            order = sorted(range(len(members)), key=lambda c: (members[c][0] is None, members[c][0]))
            length, bag = batch["m"].to_numpy()[order], batch["bag"].take(pa.array(order, pa.int64())).to_pylist()
            scores = np.zeros((len(order), len(block)), np.int64)
            for a in range(0, len(order), CLASSES_AT_ONCE):
                some = bag[a : a + CLASSES_AT_ONCE]
                place, count = np.frombuffer(b"".join(some), "<i4").reshape(-1, 2).T.astype(np.int64)
                row = np.repeat(np.arange(len(some)), [len(b) // 8 for b in some])
                parts = np.zeros((len(some), len(vocabulary)), number)
                parts[row, place] = weights[place] * (1_000_000_000 * count // (1000 * count + 20 * length[a + row]))
                scores[a : a + len(some)] = parts @ asked
            members = [members[c] for c in order]
            found = [(i, *pair) for i in range(len(block)) for pair in _best_members(scores[:, i], members, k)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                                              pa.array([f[2] for f in found], batch["members"].type.value_type.field("id").type)], names=["item", "score", "id"])

    kind = documents.schema[key].dataType.simpleString()
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return classes.mapInArrow(score, f"item long, score long, id {kind}").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_texts(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", k: int = RESULTS) -> DataFrame:
    """``item, rank, key, score`` of the k texts that match each item best, all with a score if fewer.

    A word counts more the fewer texts have it and the more often the text does, and less in long texts.
    Upper-case ASCII letters equal lower-case ones. Equal scores go by ascending key, null keys last. Null
    texts have no words; repeated rows are ranked each. Items go in blocks, with a pass over the texts for each.
    """
    ship_package(documents.sparkSession)
    kinds = items.schema[item].dataType.simpleString(), documents.schema[key].dataType.simpleString()
    schema = f"{item} {kinds[0]}, rank int, {key} {kinds[1]}, score long"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items.select(item, item_text)):
        names = documents.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"item long, name {kinds[0]}")
        ranked = _ranked(documents, block, key, text, k).join(F.broadcast(names), "item")
        found = found.union(ranked.select("name", "rank", "id", "score"))
    return found


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_texts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
