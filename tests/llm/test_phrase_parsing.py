import hashlib
import random
from collections import Counter

import pytest

from flowguard.llm import packing, phrase_parsing
from flowguard.llm.phrase_parsing import remove_repeats, repeat_report


def brute_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[p : p + length] for t in texts for p in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        runs = [(a, b) for a, b in zip([i for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1])],
                                       [i + 1 for i, g in enumerate(gone) if g and (i + 1 == len(t) or not gone[i + 1])])]
        out.append((len(t), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_report_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = {(r.doc_id, n, n - len(kept), len(runs), hashlib.sha256(kept).hexdigest())
                for r, (n, runs, kept) in zip(rows, brute_force([r.text for r in rows], 400))}
    found = set(map(tuple, repeat_report(spark, folder).collect()))
    assert found == expected and any(r[2] for r in expected)


@pytest.mark.parametrize("length", [60, 400])
def test_odd_and_repetitive_texts(spark, monkeypatch, length):
    monkeypatch.setattr(packing, "KEYS_PER_BUCKET", 500)
    draw = random.Random(length)
    prose = lambda n: "".join(draw.choice("abcdé 中\n") for _ in range(n))
    passage, long = prose(length + 37), prose(3 * length)
    texts = [None, "", "short", "short", "a" * 5 * length, "xyz" * length, long, long, long[:length], long[1:],
             long[: length // 2] + "#" + long[length // 2 :], "é" * length, passage[:length]]
    texts += [prose(draw.randrange(3 * length)) + passage[draw.randrange(40) :] + prose(draw.randrange(90)) for _ in range(40)]
    frame = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(5)
    found = {r.doc_id or 0: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(frame, length=length).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, length)
    assert remove_repeats(frame.limit(0)).count() == 0


def test_equal_strings_meet_across_runs_of_texts(spark, monkeypatch):
    monkeypatch.setattr(phrase_parsing, "BLOCK_BYTES", 1000)
    texts = ["".join(random.Random(i % 7).choices("abcdefgh ", k=900)) + str(i) for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame).collect()}
    assert [found[i] for i in range(30)] == [kept for _, _, kept in brute_force(texts, 400)]
