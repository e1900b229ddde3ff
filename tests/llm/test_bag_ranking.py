import math
import re
from collections import Counter

from flowguard.llm import bag_ranking
from flowguard.llm.bag_ranking import rank_texts, ranking_report

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def brute_force(documents, items, k=50):
    words = lambda t: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(words(t))) for i, t in documents]
    texts, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            if bag:
                m = 50 + 50 * bag.total() * texts // total
                s = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m)) for w in set(words(text)) if w in bag)
                scores += [(-s, i is None, i)] if s > 0 else []
        out += [(item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(out, key=str)


def test_report_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(i, "text").collect()]
                        for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ranking_report(spark, folder).collect()), key=str) == brute_force(documents, items)


def test_copies_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(bag_ranking, "ITEMS", 2)
    monkeypatch.setattr(bag_ranking, "CLASSES_AT_ONCE", 3)
    documents = [(i, "Red fox, blue fish") for i in range(40, 0, -1)] + [(i, "fish RED blue fox!") for i in range(50, 60)]
    documents += [(60, None), (61, ""), (62, "?!"), (None, "red É中 red"), (63, "red é中"), (64, "red"), (64, "red"), (65, "blue_red " * 3000)]
    items = [(1, "red red"), (2, "É中"), (3, None), (4, "fish blue a"), (5, "unseen")]
    frame = spark.createDataFrame([(*d, 1, "n") for d in documents], "doc_id long, text string, score int, bag string").repartition(4)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    assert sorted(map(tuple, rank_texts(frame, asked, k=7).collect()), key=str) == brute_force(documents, items, 7)
    assert rank_texts(frame.limit(0), asked).count() == 0 and rank_texts(frame, asked.limit(0)).count() == 0
