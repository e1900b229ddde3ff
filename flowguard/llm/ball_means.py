"""Compression of vectors to a byte for each part, with codebooks trained by ball k-means.

Vectors become whole numbers and are cut into equal parts; each part position has a codebook of its own.
The parts of one entry are a ball around it. Every round after the first knows each part's last entry:
only entries closer to it than twice the ball's radius are neighbours that a part may move to. A part
nearer to its entry than half the way to any neighbour lies in the stable core and stays without another
distance. The others lie in rings, by how many neighbours are closer to the entry than twice the part's
distance, and those alone are candidates. All bounds are exact in whole numbers, ties included.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.shipping import ship_package
from flowguard.session import run_dir, write_table

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
BATCH_VALUES = 1 << 20


def nearest_in_rings(x: np.ndarray, book: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The entry of ``book`` nearest to each row, the lower one on ties, given each row's last entry."""
    gaps = ((book[:, None] - book[None]) ** 2).sum(-1)
    order = np.argsort(gaps, axis=1, kind="stable")
    ranked = np.take_along_axis(gaps, order, 1)
    least = ((x - book[own]) ** 2).sum(1)
    ring = np.zeros(len(x), np.int64)
    by_ball = np.argsort(own, kind="stable")
    edges = np.searchsorted(own[by_ball], np.arange(len(book) + 1))
    for ball, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        members = by_ball[a:b]
        # The entry itself is its own first neighbour, at distance 0.
        if b > a and np.searchsorted(ranked[ball], 4 * least[members].max(), "right") > 1:
            ring[members] = np.searchsorted(ranked[ball], 4 * least[members], "right")
    best, start = own.astype(np.int64), own
    going, rank = np.flatnonzero(ring > 1), 0
    while len(going):
        entry = order[start[going], rank]
        distance = ((x[going] - book[entry]) ** 2).sum(1)
        better = (distance < least[going]) | ((distance == least[going]) & (entry < best[going]))
        best[going[better]], least[going[better]] = entry[better], distance[better]
        rank += 1
        going = going[ring[going] > rank]
    return best


def nearest(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The entry nearest to each row among all, the lower one on ties."""
    best, least = np.zeros(len(x), np.int64), ((x - book[0]) ** 2).sum(1)
    for entry in range(1, len(book)):
        distance = ((x - book[entry]) ** 2).sum(1)
        better = distance < least
        best[better], least[better] = entry, distance[better]
    return best


def _parts(column, books):
    """Arrow lists of whole numbers as (row, part, place); short vectors end in zeros."""
    sizes, (parts, _, width) = np.diff(column.offsets.to_numpy()), books.shape
    out = np.zeros((len(sizes), parts * width), np.int64)
    out[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out.reshape(-1, parts, width)


def _slices(batches, width):
    for batch in batches:
        step = max(1, BATCH_VALUES // width)
        for a in range(0, batch.num_rows, step):
            yield batch.slice(a, step)


def _coded(rows, books, first):
    """Rows with the code of each vector under ``books``; all but the first time from its last code."""
    kept = [c for c in rows.columns if c not in ("code", "error")]
    parts, _, width = books.shape

    def assign(batches):
        for batch in _slices(batches, parts * width):
            x = _parts(batch["v"], books)
            if first:
                code = np.column_stack([nearest(x[:, p], books[p]) for p in range(parts)])
            else:
                old = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
                code = np.column_stack([nearest_in_rings(x[:, p], books[p], old[:, p]) for p in range(parts)])
            error = ((x - books[np.arange(parts), code]) ** 2).sum((1, 2))
            codes = pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), codes, pa.array(error)], names=[*kept, "code", "error"])

    schema = rows.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return write_table(rows.mapInArrow(assign, schema), run_dir(rows.sparkSession, "vector_codes"))


def _moved(coded, books):
    """Every entry replaced by the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape

    def added(batches):
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in _slices(batches, parts * width):
            x = _parts(batch["v"], books)
            code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts):
                np.add.at(sums[p], code[:, p], x[:, p])
                counts[p] += np.bincount(code[:, p], minlength=entries)
        used = np.flatnonzero(counts)
        totals = np.column_stack([counts.reshape(-1, 1), sums.reshape(-1, width)])[used]
        yield pa.RecordBatch.from_pydict({"place": pa.array(used), "totals": pa.array(totals.tolist(), pa.list_(pa.int64()))})

    sums = coded.select("v", "code").mapInArrow(added, "place long, totals array<long>")
    # One row for each entry of the codebooks.
    rows = sums.groupBy("place").agg(F.array(*[F.sum(F.get("totals", F.lit(i))) for i in range(width + 1)])).collect()
    books = books.copy()
    for place, (count, *total) in rows:
        books[divmod(place, entries)] = np.array(total) // count
    return books


def compress_vectors(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The rows with ``code`` (a byte for each part) and ``error``, and the codebooks (part, entry, place).

    Each component becomes ``scale`` times its value, rounded down. Rows whose vector is null or holds a
    null or non-finite component are left out. Codebooks start as the vectors with the smallest keys (null
    keys last, equal keys by their vectors); with fewer vectors than ``entries`` (256 at most), they are
    smaller. Vectors whose size is not that of the longest, rounded up to whole parts, count as ending in
    zeros. ``error`` is the squared distance between vector and code. An existing column of either name
    is replaced, and so is a column ``v``, which holds the whole numbers.
    """
    ship_package(vectors.sparkSession)
    x = F.col(vector)
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = vectors.where(finite).withColumn("v", F.transform(x, lambda c: F.floor(c.cast("double") * scale)))
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 1
    start = rows.orderBy(F.col(key).asc_nulls_last(), "v").limit(entries).select("v").collect()
    books = np.zeros((max(1, len(start)), parts * -(-longest // parts)), np.int64)
    for book, row in zip(books, start):
        book[: len(row.v)] = row.v
    books = np.ascontiguousarray(books.reshape(len(books), parts, -1).swapaxes(0, 1))
    coded = _coded(rows, books, first=True)
    for _ in range(rounds):
        books = _moved(coded, books)
        coded = _coded(coded, books, first=False)
    return coded, books


def code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable vector, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(vectors, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
