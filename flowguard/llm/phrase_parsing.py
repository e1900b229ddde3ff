"""Removal of long strings that occur more than once anywhere in a corpus, by prefix-free parsing.

A rolling hash of a few bytes triggers a cut about every 32 bytes. Cuts depend on nearby bytes alone, so
equal strings are cut alike wherever they stand, and a position is known by the rest of its phrase and
what follows it. That gives two levels of order, as with the suffix arrays of the dictionary and of the
parse. First, whole phrases are ordered with all that the strings starting in them cover: where that
occurs twice, all those strings do, and where even what follows the phrase is found once, none does.
Only phrases that continue alike but not for long enough are left, at the ends of repeated passages.
The strings that start in them are ordered themselves.

Only the first bytes of a suffix decide whether it is repeated, so suffixes are ordered by a 64-bit hash
of these and not alphabetically: equal ones are neighbours just the same.
"""

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flowguard.functions.shipping import ship_package
from flowguard.llm import packing, spans
from flowguard.session import run_dir, write_table

REPEAT_BYTES = 400
#: Bytes that decide a cut, and the mean distance of cuts as a power of two.
TRIGGER_BYTES, PHRASE_BITS = 12, 5
#: Texts held together in one block, unless a single one is longer; a task needs about 60 times as much memory.
BLOCK_BYTES = 2 << 20


class Parse:
    """The strings of ``length`` bytes in a run of texts, by the phrases they start in.

    ``first`` to ``last`` are the starts that a phrase answers for, up to ``reach`` bytes before the next
    cut; ``phrase`` and ``rest`` are the hashes of all these strings' bytes and of those after the cut
    that all of them cover. ``far`` has the starts with no cut within reach.
    """

    def __init__(self, data, offsets, length):
        self.codes, self.length = spans._BYTE_CODES[data], length
        reach = length // 3
        grams = np.arange(max(0, len(data) - TRIGGER_BYTES + 1))
        cuts = np.flatnonzero(spans.rolling(self.codes, grams, grams + TRIGGER_BYTES) >> np.uint64(64 - PHRASE_BITS) == 0)
        text = np.searchsorted(offsets, cuts, "right") - 1
        first = np.maximum(np.maximum(np.append(-1, cuts[:-1])[: len(cuts)] + 1, cuts - reach + 1), offsets[text])
        last = np.minimum(cuts, offsets[text + 1] - length)
        used = first <= last
        self.first, self.last, cuts = first[used], last[used], cuts[used]
        self.phrase = spans.rolling(self.codes, self.first, self.last + length)
        self.rest = spans.rolling(self.codes, cuts, cuts + length - reach)
        starts = np.repeat(np.diff(offsets) >= length, 2)
        edges = np.column_stack([offsets[:-1], offsets[1:] - length + 1]).ravel()[starts]
        self.far = np.flatnonzero(self._inside(edges[::2], edges[1::2]) & ~self._inside(self.first, self.last + 1))

    def _inside(self, starts, ends):
        """True in any of the stretches, which do not overlap."""
        change = np.zeros(len(self.codes) + 1, np.int8)
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
        return np.cumsum(change[:-1], dtype=np.int8) > 0

    def phrase_keys(self):
        return np.unique(np.concatenate([self.phrase, self.rest]), return_counts=True)

    def settle(self, totals):
        """Whether all strings of a phrase are repeated, and the starts of those to look at one by one."""
        keys, _ = self.phrase_keys()
        whole, rest = totals[np.searchsorted(keys, self.phrase)], totals[np.searchsorted(keys, self.rest)]
        mixed = rest > whole
        return whole > 1, np.flatnonzero(self._inside(self.first[mixed], self.last[mixed] + 1)), mixed

    def open_starts(self, totals):
        return np.concatenate([self.settle(totals)[1], self.far])

    def string_hashes(self, starts):
        return spans.rolling(self.codes, starts, starts + self.length)

    def repeated(self, phrase_totals, string_totals):
        """True for each byte inside a repeated string."""
        starts = self.open_starts(phrase_totals)
        hashes = self.string_hashes(starts)
        found = starts[string_totals[np.searchsorted(np.unique(hashes), hashes)] > 1] if len(starts) else starts
        whole = self.settle(phrase_totals)[0]
        change = np.zeros(len(self.codes) + 1, np.int64)
        for begins, ends in ((found, found + self.length), (self.first[whole], self.last[whole] + self.length)):
            np.add.at(change, begins, 1)
            np.add.at(change, ends, -1)
        return np.cumsum(change[:-1]) > 0


def _blocks(documents, key, text):
    kind = documents.schema[key].dataType.simpleString()
    schema = f"block string, ids array<{kind}>, ends array<long>, text binary"
    arrow = to_arrow_schema(documents.sparkSession.createDataFrame([], schema).schema)

    def built(batches):
        for batch in batches:
            for rows, data, offsets in spans.text_runs(batch["text"], BLOCK_BYTES):
                row = {"block": uuid.uuid4().hex, "ids": batch["id"][rows.start : rows.stop].to_pylist(), "ends": offsets[1:].tolist(),
                       "text": zstandard.ZstdCompressor(level=3).compress(data.tobytes())}
                yield pa.RecordBatch.from_pylist([row], schema=arrow)

    return documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(built, schema)


def _read(block, length):
    """A block's bytes, the offsets of its texts in them, and their parse."""
    row = block.select(["ends", "text"]).to_pylist()[0]
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["text"]), np.uint8)
    offsets = np.append(0, row["ends"]).astype(np.int64)
    return data, offsets, Parse(data, offsets, length)


def _totals(replies):
    return packing.joined(replies.combine_chunks().sort_by("bucket")["totals"], packing.I8)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` and ``kept`` of every text without its repeated strings.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, be it in the
    same text; no string runs over two texts. ``removed`` lists the stretches taken out (start and end in
    bytes) and ``kept`` holds the other bytes, which may begin or end inside a character. Null texts count
    as empty; repeated rows are texts of their own, so their long texts go altogether; null keys stay.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = write_table(_blocks(documents, key, text), run_dir(spark, "text_blocks"))
    asked_schema = "block string, keys binary, counts binary, n_keys long"

    def asked_row(block, keys, counts):
        return pa.table({"block": block, "keys": [packing.packed_rising(keys)], "counts": [packing.packed(counts, packing.I4)], "n_keys": [len(keys)]})

    def ask_phrases(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield from asked_row(row["block"], *_read(row, length)[2].phrase_keys()).to_batches()

    phrases = packing.corpus_totals(texts.select("block", "ends", "text").mapInArrow(ask_phrases, asked_schema),
                                    2 * (texts.select(F.sum(F.element_at("ends", -1))).first()[0] or 0) >> PHRASE_BITS)
    phrases = write_table(phrases, run_dir(spark, "phrase_totals"))

    def ask(block, replies):
        _, _, parse = _read(block, length)
        keys, counts = np.unique(parse.string_hashes(parse.open_starts(_totals(replies))), return_counts=True)
        return asked_row(block["block"], keys, counts)

    asked = write_table(texts.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(ask, asked_schema), run_dir(spark, "strings"))
    strings = packing.corpus_totals(asked, asked.agg(F.sum("n_keys")).first()[0] or 0)
    replies = phrases.withColumn("level", F.lit(0)).unionByName(strings.withColumn("level", F.lit(1)))
    schema = f"{key} {documents.schema[key].dataType.simpleString()}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

    def cut_out(block, replies):
        data, offsets, parse = _read(block, length)
        level = replies["level"].to_numpy()
        gone = parse.repeated(*(_totals(replies.filter(pa.array(level == n))) for n in (0, 1)))
        before = np.append(0, np.cumsum(gone))
        inside = np.append(gone, False) & np.append(False, gone)
        inside[offsets] = False
        begins = np.flatnonzero(gone & ~inside[:-1])
        ends = np.flatnonzero(gone & ~inside[1:]) + 1
        text = np.searchsorted(offsets, begins, "right") - 1
        pairs = pa.StructArray.from_arrays([pa.array(begins - offsets[text]), pa.array(ends - offsets[text])], ["start", "end"])
        bounds = pa.array(np.searchsorted(begins, offsets), pa.int32())
        left = pa.py_buffer((offsets - before[offsets]).astype(np.int32))
        return pa.table({key: block["ids"].combine_chunks().flatten(), "n_bytes": np.diff(offsets), "removed": pa.ListArray.from_arrays(bounds, pairs),
                         "kept": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, left, pa.py_buffer(data[~gone].tobytes())])})

    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(cut_out, schema)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what stays."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
