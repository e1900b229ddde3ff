"""From raw documents to token ids for training: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. Its result is
written as Parquet and read again, so a lost executor never costs more than one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from flowguard.llm.marked_words import encode_pieces
from flowguard.llm.near_copies import drop_near_copies
from flowguard.llm.repetition import keep_unrepetitive
from flowguard.llm.secret_scan import mask_secrets
from flowguard.llm.source_mix import in_mixed_order
from flowguard.session import run_dir, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_unrepetitive(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal or near-equal texts."""
    return drop_near_copies(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return mask_secrets(docs, run_dir(spark, "secret_ledger"), length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch has the sources at their target weights."""
    return in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, and its slot in the mix: files are not read back in order."""
    return encode_pieces(in_mixed_order(docs, into="mix_slot"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("secret scan", secrets),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_dir(spark, "corpus"))
    return docs
