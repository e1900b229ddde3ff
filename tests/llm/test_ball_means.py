import hashlib
import math

import numpy as np

from flowguard.llm.ball_means import code_report, compress_vectors, nearest, nearest_in_rings


def plain(rows, parts=16, entries=64, rounds=2, scale=256):
    """Lloyd's rounds with all distances, over (key, vector)."""
    kept = sorted((i, [math.floor(scale * float(c)) for c in v]) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v))
    x = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        distances = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = distances.argmin(-1)
        if step < rounds:
            for p in range(parts):
                for e in set(code[:, p].tolist()):
                    books[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    return {i: (bytes(c.tolist()).hex(), int(d.min(-1).sum())) for (i, _), c, d in zip(kept, code, distances)}, books


def test_report_matches_all_distances(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        rows = spark.read.parquet(f"{data_dir}/{scale}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
        expected, books = plain([(r.vec_id, r.embedding) for r in rows])
        labels, sums = {r.vec_id: r.label for r in rows}, {}
        for i, (_, error) in expected.items():
            sums[labels[i]] = sums.get(labels[i], 0) + error
        digest = hashlib.sha256(",".join(str(v) for v in books.ravel().tolist()).encode()).hexdigest()
        found = sorted(map(tuple, code_report(spark, f"{data_dir}/{scale}").collect()))
        assert found == [(i, code, error, sums[labels[i]], digest) for i, (code, error) in sorted(expected.items())]


def test_rings_find_the_nearest_entry_from_any_start():
    draw = np.random.default_rng(3)
    for spread in (3, 50):  # few distinct values give many ties
        x, book = draw.integers(-spread, spread, (500, 3)), draw.integers(-spread, spread, (20, 3))
        for own in (np.zeros(500, np.int64), draw.integers(0, 20, 500), nearest(x, book)):
            assert (nearest_in_rings(x, book, own) == ((x[:, None] - book[None]) ** 2).sum(-1).argmin(1)).all()


def test_odd_vectors(spark):
    draw = np.random.default_rng(4)
    usable = [(i, draw.normal(size=8).tolist()) for i in range(40)] + [(i, [1.0] * 8) for i in range(40, 60)]
    odd = [(60, None), (61, [None] * 8), (62, [float("nan")] * 8), (63, [float("inf")] + [0.0] * 7)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in usable + odd], "id long, x array<double>, code string, error int").repartition(3)
    coded, books = compress_vectors(frame, "id", "x", parts=4, entries=8, rounds=3)
    expected, expected_books = plain(usable, 4, 8, 3)
    assert {r.id: (bytes(r.code).hex(), r.error) for r in coded.collect()} == expected and (books == expected_books).all()
    few, _ = compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (None, [1.0]), (1, [1.0, 2.0, 3.0])], "id long, x array<float>"), "id", "x", parts=2)
    assert [r.error for r in few.collect()] == [0, 0, 0]
    assert compress_vectors(frame.limit(0), "id", "x")[0].count() == 0
