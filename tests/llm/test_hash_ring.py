import zlib
from collections import Counter, defaultdict

from flowguard.llm.hash_ring import assign_shards, shard_report


def check_slots(rows, shards):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    sizes = [len(by_shard[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_all_documents_have_a_slot(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = shard_report(spark, folder).collect()
    check_slots(rows, 16)
    assert Counter(r.doc_id for r in rows) == Counter(list(texts))
    for r in rows:
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))


def test_equal_keys_nulls_and_clashing_names(spark):
    rows = [(7, "hot", 1)] * 500 + [(None, None, None)] * 20 + [(i, str(i), i) for i in range(480)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, run_arc long")
    placed = assign_shards(frame, "doc_id", 7).collect()
    check_slots(placed, 7)
    assert Counter((r.doc_id, r.text, r.run_arc) for r in placed) == Counter(rows)
    assert assign_shards(frame.limit(0), "doc_id", 7).count() == 0


def test_most_rows_stay_when_a_shard_is_added(spark):
    frame = spark.range(40_000).withColumnRenamed("id", "key")
    before = {r.key: r.shard for r in assign_shards(frame, "key", 16).collect()}
    after = {r.key: r.shard for r in assign_shards(frame, "key", 17).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.2 * len(before)
