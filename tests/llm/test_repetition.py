import re
from collections import Counter

from flowguard.llm.repetition import WINDOW_SHARES, keep_unrepetitive, measure_repetition, verdict

# Short texts made up for the test.
TEXTS = [None, "", "  \n\t ", "a b c a b c", "one two three four five six seven " * 3, "x\nx\n x\nx\n\ny\n\n", "é è\x0bê # $ |é è ê",
         " ".join(f"w{i}" for i in range(80)), " ".join(f"w{i % 67}" for i in range(90)), "a a a a a\na a", "wordy " * 3000,
         "\n".join(["the same line of some words here"] * 4 + [f"line {i} is new {i * i}" for i in range(40)]), "é" * 5000, "tail x y z"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    inside = {}
    for size in (3, *WINDOW_SHARES):
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        count = Counter(windows)
        inside[size] = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(size)}
    seen, dup_lines, dup_chars = set(), 0, 0
    for line in text.split("\n"):
        if found := re.findall(r"[^\x20\x09-\x0D]+", line):
            if line in seen:
                dup_lines += 1
                dup_chars += sum(map(len, found))
            seen.add(line)
    chars = sum(map(len, words))
    shares = [sum(len(words[i]) for i in inside[s]) / max(chars, 1) for s in WINDOW_SHARES]
    return (len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(inside[3]), shares, dup_chars / max(chars, 1))


def test_measures_match_plain_counting(spark, data_dir):
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = TEXTS + real
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows = measure_repetition(frame).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *counts, shares, lines = plain(texts[r.doc_id])
        assert list(r.repetition[:5]) == counts, r.doc_id
        assert all(abs(a - b) < 1e-9 for a, b in zip([*r.repetition.window_shares, r.repetition.line_share], [*shares, lines]))


def test_filter_keeps_rows_and_clashing_columns(spark):
    clean = " ".join(f"w{i}" for i in range(80))
    rows = [(1, clean, "a", None), (1, clean, "a", None), (2, "spam text again " * 40, "b", 3), (3, None, None, 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, repetition string, kept long")
    assert sorted(keep_unrepetitive(frame).collect()) == [(1, clean, "a", None)] * 2
    assert keep_unrepetitive(frame.limit(0)).count() == 0


def test_good_documents_stay(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    documents = spark.read.parquet(f"{folder}/documents.parquet").join(good, "doc_id", "left_semi")
    failed, kept = verdict()
    judged = measure_repetition(documents).select(failed.alias("failed"), kept.alias("kept"))
    assert judged.where("not failed and not kept").count() == 0
