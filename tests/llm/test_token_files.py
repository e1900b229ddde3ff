import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from flowguard.llm import token_files
from flowguard.llm.token_files import TokenFile, read_token_files, token_file_report, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TOKENIZER = Tokenizer.from_file(PATH)


def encoded(text):
    ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


def test_report_matches_the_library(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    start, expected = 0, []
    for doc_id, text in documents:
        ids = encoded(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file_report(spark, folder).collect())) == expected


def test_odd_rows_in_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_FILE", 3)
    rows = [(5, "a b", "x"), (None, "no key", None), (5, "a b", "x"), (1, None, None), (2, "", None), (7, "a<|endoftext|>b" * 9, None), (9, "long " * 50_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, file string")
    files = write_token_files(frame, PATH, str(tmp_path / "out"), 2)
    read = read_token_files(str(tmp_path / "out"), files, lambda ids: (ids.tolist(),), "ids array<long>").collect()
    by_key = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    read.sort(key=lambda r: r.start)
    assert [r.key for r in read] == [r[0] for r in by_key]
    assert [r.ids for r in read] == [encoded(r[1]).tolist() for r in by_key]
    nothing = write_token_files(frame.limit(0), PATH, str(tmp_path / "none"), 2)
    assert read_token_files(str(tmp_path / "none"), nothing, lambda ids: (len(ids),), "n long").count() == 0


def test_damage_is_noticed_and_one_document_is_read_alone(spark, tmp_path):
    frame = spark.createDataFrame([(i, f"text {i} " * 50) for i in range(20)], "doc_id long, text string").coalesce(1)
    folder = str(tmp_path / "out")
    name = write_token_files(frame, PATH, folder, 2).first().file
    raw = bytearray(fs.LocalFileSystem().open_input_file(f"{folder}/{name}").read())
    assert zstandard.ZstdDecompressor().stream_reader(bytes(raw), read_across_frames=True).read()
    whole = TokenFile(pa.BufferReader(bytes(raw)))
    middle = int(whole.frames.starts[3] + whole.frames.starts[4]) // 2
    raw[middle] ^= 255
    damaged = TokenFile(pa.BufferReader(bytes(raw)))
    assert damaged.ids(7).tolist() == whole.ids(7).tolist()
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.ids(2)


def test_files_that_begin_with_equal_keys_keep_their_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_FILE", 2)
    frame = spark.createDataFrame([(5, f"text {i}") for i in range(9)] + [(7, "last")], "doc_id long, text string").coalesce(1)
    folder = str(tmp_path / "out")
    read = read_token_files(folder, write_token_files(frame, PATH, folder, 2), lambda ids: (len(ids),), "n long").collect()
    assert [r.key for r in sorted(read, key=lambda r: r.start)] == [5] * 9 + [7]
