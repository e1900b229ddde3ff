import math

import numpy as np

from flowguard.llm import longest_first
from flowguard.llm.longest_first import search_longest_first, search_report, whole_vectors


def brute_force(rows, is_query, k):
    usable = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_report_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, search_report(spark, folder).collect())) == brute_force(rows, lambda i: i % 100 == 0, 10)


def test_odd_vectors_in_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(longest_first, "CHUNK_ROWS", 20)
    monkeypatch.setattr(longest_first, "QUERIES_PER_BLOCK", 3)
    draw = np.random.default_rng(1)
    rows = [(i, (draw.normal(size=6) * draw.choice([0.1, 1, 5])).tolist()) for i in range(150)]
    rows += [(i, [1.0] * 6) for i in range(150, 190)] + [(190, None), (191, [1.0, None] * 3), (192, [float("nan")] * 6), (193, [0.0] * 6), (194, [2.0]), (195, [float("inf")] * 6)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, x array<double>"), "vec_id", "x")
    found = search_longest_first(vectors, vectors.where("id % 7 = 0"), 5).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 7 == 0, 5)
    few = vectors.where("id < 3")
    assert search_longest_first(few, few, 5).count() == 6
    assert search_longest_first(vectors.limit(0), vectors.limit(0), 5).count() == 0
