from collections import Counter

import corpus_pipeline
from flowguard.session import run_dir, write_table


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "mix_slot", "piece_ids"]
    rows = result.collect()
    assert 0 < len(rows) < documents.count() and len({r.doc_id for r in rows}) == len(rows)
    assert all(len(r.text) == r.n_chars and r.piece_ids for r in rows)


def test_prefixes_of_the_result_are_on_target(spark):
    sizes = {"a": 3000, "b": 1000, "c": 500}
    rows = [(f"{s}{i}", f"text {i} " * (i % 50), s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    for _, stage in corpus_pipeline.STAGES[-2:]:
        docs = write_table(stage(spark, docs, ""), run_dir(spark, "corpus"))
    order = [s for _, s in sorted({(r.mix_slot, r.source) for r in docs.select("mix_slot", "source").collect()})]
    assert docs.count() == len(rows) and Counter(order) == {s: -(-n // 64) for s, n in sizes.items()}
    total = sum(n**0.7 for n in sizes.values())
    for end in range(1, 30):
        assert all(abs(order[:end].count(s) - end * n**0.7 / total) < 1 for s, n in sizes.items())
