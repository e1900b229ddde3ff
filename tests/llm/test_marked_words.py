import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from flowguard.llm.marked_words import digest_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SIGNS = "    \n\tabcthe'éß½ 　漢字🙂▁▁<>s/\x00\x1c"


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    draw = random.Random(6)
    mixed = ["".join(draw.choice(SIGNS) for _ in range(draw.randint(0, 50))) for _ in range(3000)]
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    return [None, "", " ", "   ", "▁", "<s> </s> <unk>", *mixed, "word " * 30_000, "q" * 2000, "  a", "a  ", *real]


def test_ids_and_digests_match_the_library(spark, texts):
    processor = SentencePieceProcessor(model_file=PATH)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    ids = [processor.encode(t or "") for t in texts]
    assert [r.piece_ids for r in sorted(encode_pieces(frame, PATH, keep=["doc_id"]).collect())] == ids
    expected = [(i, len(x), sha(",".join(map(str, x))), sha(processor.decode(x))) for i, x in enumerate(ids)]
    assert sorted(map(tuple, digest_pieces(frame, PATH, keep=["doc_id"]).collect())) == expected


def test_clashing_columns_and_no_rows(spark):
    frame = spark.createDataFrame([("a b", "own", None)], "text string, digest string, doc_id long")
    assert digest_pieces(frame, PATH).first().digest == "own"
    assert digest_pieces(frame.limit(0), PATH).count() == 0
