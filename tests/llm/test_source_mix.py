from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowguard.llm import source_mix
from flowguard.llm.source_mix import in_mixed_order, mix_report, mix_sources, schedule


def order_of(sources, blocks, weights):
    """The source of every slot; sources are numbered class by class."""
    items = [(c, r) for c, (m, n) in enumerate(zip(sources, blocks)) for _ in range(n) for r in range(m)]
    runs = schedule(sources, blocks, weights).to_pylist()
    placed = {run["slot"] + k: items[run["item"] + k] for run in runs for k in range(run["length"])}
    assert sorted(placed) == list(range(len(items))) and Counter(placed.values()) == Counter(items)
    return [placed[slot] for slot in range(len(items))]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 60), st.integers(1, 1000)), min_size=1, max_size=12))
def test_every_prefix_is_within_one_block(classes):
    size = {(c, r): n for c, (m, n, _) in enumerate(classes) for r in range(m)}
    target, seen = dict.fromkeys(size, 0.0), Counter()
    for source in order_of(*zip(*classes)):
        seen[source] += 1
        time = 1.0
        while time > 1e-9 and (open_ := [s for s in size if target[s] < size[s] - 1e-9]):
            total = sum(classes[c][2] for c, _ in open_)
            step = min(time, *((size[s] - target[s]) * total / classes[s[0]][2] for s in open_))
            for s in open_:
                target[s] += step * classes[s[0]][2] / total
            time -= step
        assert all(abs(seen[s] - target[s]) < 1 + 1e-5 for s in size)


def test_long_mixes_stay_on_target():
    weights = np.array([1 / 3] + [2 / 57] * 18 + [2 / 57 - 1e-5, 1e-5])
    order = np.array([c for c, _ in order_of([1] * 21, np.ceil(weights * 200_000).astype(int), weights)])[:199_000]
    for source, weight in enumerate(weights / weights.sum()):
        assert np.abs(np.cumsum(order == source) - weight * np.arange(1, len(order) + 1)).max() < 1.001


def test_all_rows_are_mixed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()
    rows = mix_report(spark, folder).collect()
    assert Counter((r.doc_id, r.source) for r in rows) == Counter(map(tuple, expected))


def test_odd_rows_and_weights(spark):
    rows = [(1, "a", 5)] * 300 + [(i, None, None) for i in range(130)] + [(None, "b", 1)] * 40
    frame = spark.createDataFrame(rows, "doc_id long, source string, period long")
    mixed = mix_sources(frame, weights={"a": 2, None: 1, "b": 1}, block_rows=10).collect()
    assert Counter((r.doc_id, r.source, r.period) for r in mixed) == Counter(rows)
    by_slot = defaultdict(set)
    for r in mixed:
        by_slot[r.mix_slot].add(r.source)
    assert all(len(sources) == 1 for sources in by_slot.values()) and len(by_slot) == 47
    early = Counter(next(iter(by_slot[slot])) for slot in range(16))
    assert abs(early["a"] - 8) <= 1 and abs(early["b"] - 4) <= 1
    ordered = in_mixed_order(frame).collect()
    assert Counter(map(tuple, ordered)) == Counter(rows)
    assert mix_sources(frame.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 10])
def test_thousands_of_sources(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(source_mix, "BROADCAST_ROWS", broadcast_rows)
    rows = [(i, f"site{i % 3000}") for i in range(7000)] + [(i, "large") for i in range(7000, 12000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), block_rows=4).collect()
    assert Counter((r.doc_id, r.source) for r in mixed) == Counter(rows)
    slots = {(r.mix_slot, r.source) for r in mixed}
    assert sorted(slot for slot, _ in slots) == list(range(3000 + 1250))


def test_an_earlier_slot_is_replaced(spark):
    frame = spark.createDataFrame([(i, "a", -1) for i in range(10)], "doc_id long, source string, mix_slot long")
    assert {r.mix_slot for r in in_mixed_order(frame, into="mix_slot").collect()} == {0}
