import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowguard.llm.pieces import split_pieces
from flowguard.llm.spans import text_runs
from flowguard.llm.token_counts import count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIGNS = "   \n\t\r'''strmdvelrSTa1é½²!?.-_ 　\u0085漢字🙂٣é‍\x00\x1c\x1f"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    mixed = ["".join(draw.choice(SIGNS) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    return mixed + ["", " ", "a<|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>  y", "it's " * 20_000, "z" * 3000]


def test_pieces_match_the_library(texts):
    splitter = Tokenizer.from_file(PATH).pre_tokenizer
    for rows, data, offsets in text_runs(pa.array(texts)):
        starts, bounds = split_pieces(data, offsets)
        for i, text in enumerate(texts[rows]):
            lengths = np.diff(np.append(starts[bounds[i]:bounds[i + 1]], offsets[i + 1]))
            assert lengths.tolist() == [len(piece) for piece, _ in splitter.pre_tokenize_str(text)]


def test_counts_match_the_library(spark, data_dir, texts):
    texts = [None, *texts, *[r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]]
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    tokenizer = Tokenizer.from_file(PATH)
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = sorted(count_tokens(frame, PATH).collect())
    assert [r.n_tokens for r in rows] == expected and rows[0].n_bytes == "own"
    assert count_tokens(frame.limit(0), PATH).count() == 0
