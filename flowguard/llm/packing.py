"""Arrays as compressed binary columns, and questions from blocks of texts to the whole corpus.

A block holds many keys (hashes of words, of strings). Rather than a row for each, its sorted keys are
cut by their first bits and sent to buckets as arrays, so that all blocks' entries for a key meet in one
bucket. An entry stands for all of a block's occurrences: a very common key costs each block one entry.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

KEYS_PER_BUCKET = 2_000_000
U8, I8, I4 = "<u8", "<i8", "<i4"


def packed(values, kind: str) -> bytes:
    """An array as compressed bytes: the first byte of all values, then the second, and so on.

    Most arrays here hold small numbers, whose upper bytes then take next to no room.
    """
    planes = np.ascontiguousarray(np.asarray(values).astype(kind)).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes))


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.stack(planes, axis=1).view(kind).ravel()


def packed_rising(values: np.ndarray) -> bytes:
    """An ascending array of unsigned 64-bit integers, by the steps between them."""
    return packed(np.diff(np.asarray(values, np.uint64), prepend=np.uint64(0)), U8)


def unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, U8), dtype=np.uint64)


def joined(column, kind: str) -> np.ndarray:
    """The arrays of an Arrow column, end to end."""
    return np.concatenate([np.zeros(0, kind), *(unpacked(data, kind) for data in column.to_pylist())])


def firsts(ranked: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)


def parts(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(number, start, end) of each stretch of sorted hashes that share their first bits."""
    numbers = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    edges = np.append(firsts(numbers), len(hashes)).astype(np.int64)
    return [(int(numbers[a]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])]


def corpus_totals(asked: DataFrame, n_keys: int) -> DataFrame:
    """For each block's keys, their counts in all blocks: ``block, bucket, totals``.

    ``asked`` has ``block``, its distinct ``keys`` (packed, rising) and their ``counts`` (packed I4), about
    ``n_keys`` in all. Joined by ascending bucket, a block's totals (packed I8)
    are in the order of its keys.
    """
    bits = int(n_keys // KEYS_PER_BUCKET).bit_length()
    cell = pa.schema([("bucket", pa.int64()), ("block", pa.string()), ("keys", pa.binary()), ("counts", pa.binary())])

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = unpacked_rising(row["keys"]), unpacked(row["counts"], I4)
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, "block": row["block"], "keys": packed_rising(keys[a:b]), "counts": packed(counts[a:b], I4)}
                                                  for bucket, a, b in parts(keys, bits)], schema=cell)

    def add_up(table):
        keys = [unpacked_rising(k) for k in table["keys"].to_pylist()]
        _, inverse = np.unique(np.concatenate([np.zeros(0, U8), *keys]), return_inverse=True)
        totals = np.bincount(inverse, joined(table["counts"], I4)).astype(np.int64)[inverse] if len(inverse) else inverse
        ends = np.cumsum([0, *map(len, keys)])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "totals": pa.array([packed(totals[a:b], I8) for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    cells = asked.select("block", "keys", "counts").mapInArrow(cut, "bucket long, block string, keys binary, counts binary")
    return cells.groupBy("bucket").applyInArrow(add_up, "block string, bucket long, totals binary")
