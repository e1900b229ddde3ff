import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flowguard.llm import restaurants
from flowguard.llm.restaurants import log_gamma, resample_tables, score_report, score_texts


def test_log_gamma():
    x = np.array([0.01, 0.5, 1, 2.5, 10, 1e4, 1e8])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-10, atol=1e-10)


@pytest.mark.parametrize("customers,others,base", [(6, 3, 0.3), (9, 40, 0.05), (4, 0, 0.9)])
def test_gibbs_step_has_the_exact_posterior(customers, others, base):
    discount, strength = restaurants.CONTEXT
    ways = {(1, 1): 1.0}  # weight of all seatings of n customers at t tables
    for n in range(1, customers):
        for t in range(1, n + 1):
            ways[n + 1, t] = ways.get((n + 1, t), 0) + ways[n, t] * (n - discount * t)
            ways[n + 1, t + 1] = ways.get((n + 1, t + 1), 0) + ways[n, t]
    weights = np.array([ways[customers, t] * math.prod((strength + discount * (others + k)) * base for k in range(t)) for t in range(1, customers + 1)])
    n = 100_000
    draw, tables = np.random.default_rng(1), np.ones(n)
    for _ in range(25):
        tables = resample_tables(draw, tables, np.full(n, customers), np.full(n, float(others)), np.full(n, base), restaurants.CONTEXT)
    found = np.bincount(tables.astype(int), minlength=customers + 1)[1:] / n
    assert np.abs(found - weights / weights.sum()).max() < 0.01


def plain(rows):
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for _, t in rows]
    held = [i is None or zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows]
    count = Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
    total = count.total()
    return [(i, h, len(ws), sum(w in count for w in ws), total, sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws))
            for (i, _), ws, h in zip(rows, tokens, held)]


def check(found, rows):
    found, expected = sorted(found, key=lambda r: (r.doc_id is None, r.doc_id)), sorted(plain(rows), key=lambda r: (r[0] is None, r[0]))
    assert len(found) == len(expected)
    for r, e in zip(found, expected):
        assert tuple(r[:5]) == e[:5] and math.isclose(r.base_score, e[5], rel_tol=1e-9) and -1e9 < r.score < 0


def test_counts_match_and_held_out_texts_score_better(spark, data_dir, monkeypatch):
    monkeypatch.setattr(restaurants, "PAIRS_PER_BUCKET", 20_000)
    monkeypatch.setattr(restaurants, "WORDS_PER_HOME", 5_000)
    folder = f"{data_dir}/sf0.01"
    found = score_report(spark, folder).collect()
    check(found, [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()])
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "A a b"), (3, "A a b"), (None, "x é É"), (5, "word " * 5000)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, held_out int")
    check(score_texts(frame).collect(), rows)
    assert score_texts(frame.limit(0)).count() == 0


def test_every_context_has_its_own_restaurant(spark):
    # Each word has one follower, which it predicts however many other words there are.
    rows = [(i, f"k{i} v{i} " * 30) for i in range(2000)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("not held_out").collect()
    assert sum(r.score for r in found) / sum(r.n_tokens for r in found) > -0.6


def seated_one_by_one(texts, asked, sweeps=250, warm=50):
    """Mean probability of each (context, word) of ``asked``, from a sampler that moves one customer at a time."""
    draw, (shared_d, shared_s), (d, strength) = random.Random(5), restaurants.SHARED, restaurants.CONTEXT
    tokens = [(c, w) for t in texts for c, w in zip([None, *t.split()], [*t.split(), None])]
    size = len({w for _, w in tokens}) + 1
    rooms = {c: {} for c, _ in tokens}
    rooms["shared"] = {}

    def chance(room, w):
        if room == "none":
            return 1 / size
        (a, b), above = ((shared_d, shared_s), "none") if room == "shared" else ((d, strength), "shared")
        tables, everyone = rooms.get(room, {}), sum(map(sum, rooms.get(room, {}).values()))
        own, n = tables.get(w, []), sum(map(len, tables.values()))
        return (sum(own) - a * len(own) + (b + a * n) * chance(above, w)) / (b + everyone)

    def sit(room, w):
        if room == "none":
            return
        (a, b), above = ((shared_d, shared_s), "none") if room == "shared" else ((d, strength), "shared")
        own, n = rooms[room].setdefault(w, []), sum(map(len, rooms[room].values()))
        at = draw.choices(range(len(own) + 1), [*(size - a for size in own), (b + a * n) * chance(above, w)])[0]
        if at == len(own):
            own.append(0)
            sit(above, w)
        own[at] += 1

    def leave(room, w):
        if room == "none":
            return
        own = rooms[room][w]
        at = draw.choices(range(len(own)), own)[0]
        own[at] -= 1
        if not own[at]:
            own.pop(at)
            leave("none" if room == "shared" else "shared", w)

    for c, w in tokens:
        sit(c, w)
    total = dict.fromkeys(asked, 0.0)
    for sweep in range(sweeps):
        for c, w in tokens:
            leave(c, w)
            sit(c, w)
        for c, w in asked if sweep >= warm else ():
            total[c, w] += chance(c, w) / (sweeps - warm)
    vocabulary = {w for _, w in tokens}
    assert math.isclose(sum(chance("a", w) for w in vocabulary) + chance("a", "unseen"), 1)
    return total


def test_scores_match_a_sampler_of_single_customers(spark, monkeypatch):
    monkeypatch.setattr(restaurants, "WARM_SWEEPS", 10)
    monkeypatch.setattr(restaurants, "KEPT_SWEEPS", 5)
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abcdefgh", [40, 20, 10, 5, 3, 2, 1, 1], k=30)) for _ in range(60)]
    rows = [(i, t) for i, t in zip((i for i in range(1000) if zlib.crc32(str(i).encode()) % 10), texts)]
    tests = ["a b c", "h h", "unseen a", "b a a d"]
    frame = spark.createDataFrame(rows + [(None, t) for t in tests], "doc_id long, text string").coalesce(1)
    found = [{r.n_tokens: r.score for r in score_texts(frame, seed=seed).where("doc_id is null").collect() if r.n_known == r.n_tokens} for seed in (1, 50)]
    pairs = {t: list(zip([None, *t.split()], [*t.split(), None])) for t in tests if "unseen" not in t}
    chances = seated_one_by_one(texts, {p for ps in pairs.values() for p in ps})
    for ps in pairs.values():
        expected = sum(math.log10(chances[p]) for p in ps)
        assert abs(sum(f[len(ps)] for f in found) / len(found) - expected) < 0.04 * len(ps)
