"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes white space as a marker before the word that follows. When no piece of a model
has a marker after another character, no piece crosses from one marked word into the next, so
a text's ids are those of its marked words in order. Each distinct marked word is segmented once and
kept in a table; texts get their ids back from it by position. Decoding joins the table's surfaces.
"""

import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from flowguard.llm import spans
from flowguard.llm.mapping import free_name, with_text_column

MARKER = "▁"


def read_model(path: str) -> bytes:
    """The model's bytes, after a check that its pieces cannot cross a marker and nothing is rewritten."""
    with open(path, "rb") as file:
        model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
    probe = " ﬁ  x\t² "
    if crossing or processor.decode(processor.encode(probe)) != probe:
        raise ValueError(f"{path} has pieces that cross white space, or changes the text it encodes")
    return model


@cache
def _table(model: bytes, describe):
    """Encoder of distinct marked words, one for each worker."""
    processor = SentencePieceProcessor(model_proto=model)
    alone = [processor.piece_to_id(MARKER)]  # a single space at a text's end; the library skips empty input

    def segment(words):
        # The processor puts a marker before what it encodes, and drops it again when it decodes.
        ids = processor.encode([word[1:].decode() for word in words], num_threads=1)
        ids = [x or alone for x in ids]
        return list(map(describe, ids, processor.decode(ids, num_threads=1)))

    return spans.Remembered(segment, most=400_000)


def marked_words(data, offsets):
    """Texts with a space put before each, as bytes and offsets, and the words' starts in them.

    A word starts at each space that does not follow another. Empty texts have no words.
    """
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.append(0, np.cumsum(filled))
    blank = data == 32
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    return data, starts, np.searchsorted(starts, offsets)


def _without_markers(data, offsets):
    """Texts with written-out markers turned to spaces, which the model does not tell apart."""
    raw, sign = data.tobytes(), MARKER.encode()
    if sign not in raw:
        return data, offsets
    texts = [raw[a:b].replace(sign, b" ") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _with_words(documents, model, text, into, kind, keep, describe, finish):
    """Add a column made by ``finish`` from what ``describe`` says of each marked word of a text."""
    shared = documents.sparkSession.sparkContext.broadcast(read_model(model))

    def prepare():
        table = _table(shared.value, describe)

        def measure(data, offsets):
            data, starts, bounds = marked_words(*_without_markers(data, offsets))
            values, inverse = table.values(data, starts, np.append(starts[1:], len(data)))
            column = np.empty(len(values), object)
            column[:] = values
            words, bounds = column[inverse].tolist(), bounds.tolist()
            return finish([words[a:b] for a, b in zip(bounds[:-1], bounds[1:])])

        return measure

    return with_text_column(documents, text, into, kind, prepare, keep)


def _ids_only(ids, surface):
    return np.array(ids, np.int32).tobytes()


def _as_id_lists(texts):
    joined = [b"".join(words) for words in texts]
    ends = np.cumsum([0, *map(len, joined)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(joined), np.int32)))


def encode_pieces(documents: DataFrame, model: str, text: str = "text", into: str = "piece_ids",
                  keep: list[str] | None = None) -> DataFrame:
    """The documents (columns ``keep``, or all) with the SentencePiece ids of each text in ``into``.

    ``model`` is a path on the Spark driver. The ids equal those of the library for the whole text,
    without begin or end ids. A null or empty text has an empty list; repeated rows each have their own.
    """
    return _with_words(documents, model, text, into, "array<int>", keep, _ids_only, _as_id_lists)


def _ids_and_surface(ids, surface):
    return len(ids), ",".join(map(str, ids)), surface


DIGESTS = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"


def _as_digests(texts):
    rows = []
    for words in texts:
        counts, ids, surfaces = zip(*words) if words else ((), (), ())
        # Each word but the first gets back the space that decoding it alone has dropped.
        decoded = " ".join(surfaces)
        rows.append((sum(counts), hashlib.sha256(",".join(ids).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    columns = zip(*rows)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_tokens", "ids_sha256", "decoded_sha256"])


def digest_pieces(documents: DataFrame, model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each text; return ``keep`` with the number of ids and digests of both results.

    The digests are SHA-256 over the ids in decimal, joined by commas, and over the decoded text, so
    that two runs or two tokenizer builds can be compared without moving the ids.
    """
    keep = documents.columns if keep is None else keep
    into = free_name(documents, "digest")
    digested = _with_words(documents, model, text, into, DIGESTS, keep, _ids_and_surface, _as_digests)
    return digested.select(*keep, f"{into}.*")


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece ids and digests of ids and decoded text, for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return digest_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep=["doc_id"])
