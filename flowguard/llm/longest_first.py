"""Exact top-k search by inner product, longest vectors first.

Vectors are turned into whole numbers, so scores are exact. An inner product is at most the product
of the two lengths, so candidates are sorted by length and cut into chunks: once a query knows k good
scores, chunks of shorter vectors cannot hold better ones and are not visited. Within a chunk, vectors
are rotated so that their weight lies in the first dimensions. The product over those, plus the
lengths of what remains, bounds the score; only candidates that can still win are scored in full.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.functions.shipping import ship_package
from flowguard.llm.ordering import number_rows
from flowguard.session import run_dir, write_table

SCALE = 1024
QUERY_STEP = 100
CHUNK_ROWS = 4096
QUERIES_PER_BLOCK = 512
#: Vectors from which the rotation is worked out. It decides speed only, never results.
ROTATION_ROWS = 20_000
_CHUNK = "members binary, vectors binary, n long"


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``v`` (each component times ``scale``, rounded down) and ``length``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    squares = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    return rows.where(finite & F.col(key).isNotNull()).select(F.col(key).alias("id"), whole.alias("v")) \
        .withColumn("length", F.sqrt(squares))


def _matrix(column, width: int) -> np.ndarray:
    """Rows of an Arrow list column as whole numbers; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _packed(rows: DataFrame, group: str, width: int) -> DataFrame:
    """One row for each group, with its vectors and their ids in binary."""
    def pack(table):
        rows = table.combine_chunks()
        if not table.num_rows:
            return pa.table({group: pa.array([], pa.int64()), "members": pa.array([], pa.binary()), "vectors": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        column = rows["v"].chunk(0)
        return pa.table({group: [rows[group][0].as_py()], "members": [rows["id"].to_numpy().tobytes()],
                         "vectors": [_matrix(column, width).astype("<i8").tobytes()], "n": [table.num_rows]})

    return rows.groupBy(group).applyInArrow(pack, f"{group} long, {_CHUNK}")


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of a bounded sample: the directions that hold most weight come first."""
    count = vectors.count()
    sample = vectors.select("v").sample(min(1.0, ROTATION_ROWS / max(count, 1)), seed=1).limit(2 * ROTATION_ROWS).toArrow()
    if not sample.num_rows:
        return np.eye(width)
    rows = _matrix(sample["v"].combine_chunks(), width).astype(float)
    return np.linalg.svd(rows.T @ rows)[2].T


def best_of(queries, query_ids, members, ids, turn, k, least):
    """The k best members for each query among those that can score ``least`` or more.

    Returns arrays of query places, member ids and scores; ties go to the smaller id.
    """
    head = max(1, turn.shape[1] // 4)
    q, m = queries @ turn, members @ turn
    bound = q[:, :head] @ m[:, :head].T
    bound += np.outer(np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(m[:, head:], axis=1))
    slack = 1 + 1e-9 * np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(m, axis=1))
    at, member = np.nonzero((bound + slack >= least[:, None]) & (query_ids[:, None] != ids[None, :]))
    scores = np.empty(len(at), np.int64)
    for a in range(0, len(at), 1 << 16):
        part = slice(a, a + (1 << 16))
        scores[part] = np.einsum("ij,ij->i", queries[at[part]], members[member[part]])
    order = np.lexsort((ids[member], -scores, at))
    at, member, scores = at[order], member[order], scores[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    top = place < k
    return at[top], ids[member[top]], scores[top]


def search_longest_first(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best vectors for each query, all if there are fewer.

    Both tables come from :func:`whole_vectors`. A vector with the query's own id is no candidate;
    ties go to the smaller id. Vectors of unequal sizes are compared as if the shorter ended in zeros.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    width = max(1, vectors.agg(F.max(F.size("v"))).first()[0] or 0, queries.agg(F.max(F.size("v"))).first()[0] or 0)
    turn = rotation(vectors, width)
    by_length = number_rows(vectors, [-F.col("length"), "id"], "place").withColumn("chunk", F.floor(F.col("place") / CHUNK_ROWS))
    chunks = write_table(_packed(by_length, "chunk", width), run_dir(spark, "chunks"))
    longest = by_length.groupBy("chunk").agg(F.max("length").alias("longest")).orderBy("chunk")
    # One number for each chunk of CHUNK_ROWS vectors.
    limits = np.array([r.longest for r in longest.collect()])
    first = chunks.where("chunk = 0").collect()
    if not first:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    first_members = np.frombuffer(first[0].vectors, "<i8").reshape(-1, width)
    first_ids = np.frombuffer(first[0].members, "<i8")

    def bounded(batches):
        """Each query's k-th best score in the first chunk, and the last chunk that can beat it."""
        for batch in batches:
            matrix, ids = _matrix(batch["v"], width), batch["id"].to_numpy()
            for a in range(0, len(ids), QUERIES_PER_BLOCK):
                part = slice(a, a + QUERIES_PER_BLOCK)
                none = np.full(len(ids[part]), -np.inf)
                at, _, scores = best_of(matrix[part], ids[part], first_members, first_ids, turn, k, none)
                last_of = np.searchsorted(at, np.arange(len(none)), "right") - 1
                full = np.bincount(at, minlength=len(none)) == k
                least = np.where(full, scores[last_of] if len(scores) else 0, -np.inf)
                lengths = batch["length"].to_numpy()[part]
                reach = [int(np.sum(limits * length * (1 + 1e-9) + 1 >= least[i])) - 1 for i, length in enumerate(lengths)]
                yield pa.RecordBatch.from_arrays([batch["id"][part], batch["v"][part], pa.array(least), pa.array(reach, pa.int64())],
                                                 names=["id", "v", "least", "last_chunk"])

    known = queries.mapInArrow(bounded, "id long, v array<long>, least double, last_chunk long")
    blocks = number_rows(known, ["last_chunk", "id"], "place").withColumn("block", F.floor(F.col("place") / QUERIES_PER_BLOCK))
    limit = blocks.groupBy("block").agg(F.max("last_chunk").alias("last_chunk"))
    least = blocks.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("id", "least"))).alias("least"))
    packed = _packed(blocks.select("block", "id", "v"), "block", width).select("block", F.col("members").alias("q_ids"), F.col("vectors").alias("q"))
    visits = packed.join(limit, "block").join(least, "block").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), "last_chunk")))
    pairs = visits.join(chunks, "chunk").select("q_ids", "q", "least", "members", "vectors")

    def visited(batches):
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids = np.frombuffer(row["q_ids"], "<i8"), np.frombuffer(row["members"], "<i8")
                least = {x["id"]: x["least"] for x in row["least"]}
                at, found, scores = best_of(np.frombuffer(row["q"], "<i8").reshape(-1, width), q_ids,
                                            np.frombuffer(row["vectors"], "<i8").reshape(-1, width), ids, turn, k,
                                            np.array([least[i] for i in q_ids.tolist()]))
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[at]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(visited, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return search_longest_first(vectors, vectors.where(F.col("id") % QUERY_STEP == 0), 10)
