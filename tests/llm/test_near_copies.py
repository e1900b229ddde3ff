import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flowguard.llm import near_copies
from flowguard.llm.near_copies import drop_near_copies, near_copy_classes, near_copy_report, shingle_bags, sketch
from flowguard.llm.spans import text_runs


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_classes(rows):
    """Least id of each component of all pairs with a weighted similarity of 0.8 or more, and pairs near it."""
    bags = {i: bag(t) for i, t in rows}
    holders = defaultdict(set)
    for i, b in bags.items():
        for shingle in b:
            holders[shingle].add(i)
    parent = {i: i for i in bags}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, b in bags.items():
        for j in set().union(*[holders[s] for s in b]) if b else [k for k, other in bags.items() if not other]:
            both, either = (b & bags[j]).total(), (b | bags[j]).total()
            if j < i and (not either or both / either >= 0.8) and find(i) != find(j):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in bags}


def test_sketches_estimate_weighted_similarity():
    draw = random.Random(1)
    pairs = []
    for _ in range(60):
        words = [draw.choice("abcdefgh") * draw.randint(1, 2) for _ in range(300)]
        cut = draw.randint(0, 250)
        pairs.append((" ".join(words), " ".join(words[cut:] + words[:40] * 2)))
    _, data, offsets = next(text_runs(pa.array([t for pair in pairs for t in pair])))
    times = sketch(*shingle_bags(data, offsets))
    errors = [(a == b).mean() - (bag(x) & bag(y)).total() / (bag(x) | bag(y)).total() for a, b, (x, y) in zip(times[::2], times[1::2], pairs)]
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_classes_match_all_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: r.class_id for r in near_copy_report(spark, folder).collect()} == brute_classes(rows)


@pytest.fixture(scope="module")
def groups():
    """Made-up groups of near copies, some linked only through others, and odd texts."""
    draw = random.Random(2)
    texts = [None, "", "a b", "a b", "a  b", "a b c"]
    for size in (70, 30, 8, 1, 1, 1):
        words = [f"w{draw.randint(0, 10**6)}" for _ in range(220)]
        for _ in range(size):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(4):
                words[draw.randrange(len(words))] = f"w{draw.randint(0, 10**6)}"
    return [(i, t, None if i % 3 else "x") for i, t in enumerate(texts)] + [(9, texts[9], None)]


@pytest.mark.parametrize("block", [1000, 16])
def test_large_sets_lose_no_link(spark, groups, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    frame = spark.createDataFrame(groups, "doc_id long, text string, node string")
    found = near_copy_classes(frame).collect()
    assert len(found) == len(groups)
    assert {r.doc_id: r.class_id for r in found} == brute_classes([r[:2] for r in groups])


def test_one_document_of_each_class_stays(spark, groups):
    frame = spark.createDataFrame(groups, "doc_id long, text string, node string")
    kept = drop_near_copies(frame).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(brute_classes([r[:2] for r in groups]).values()))
    assert {tuple(r) for r in kept} <= set(groups)
    assert drop_near_copies(frame.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "some words"), (None, "some words"), (3, "others")], "doc_id long, text string")
    assert len(drop_near_copies(nameless).collect()) == 2
