"""Token counts of texts from a tokenizer compiled into a finite-state transducer.

A byte-level BPE vocabulary is a deterministic transducer over bytes: reading one more byte changes
the number of tokens of what was read by a fixed amount, which annotates the transition. It rests
on a property of BPE: a sequence of tokens is the encoding of its text exactly if every two
neighbours are the encoding of theirs. So a state needs only the tokens that are still open, each
with the token before it and its count. States and transitions are made when first met.

Texts are cut into pieces by the transducer of :mod:`flowguard.llm.pieces`, which composes the maps
of text chunks by a prefix scan. Each distinct piece runs through the count transducer once.
"""

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm import spans
from flowguard.llm.mapping import with_text_column
from flowguard.llm.pieces import split_pieces

MOST_TOKENS = 512
_STATES_KEPT = 150_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class CountTransducer:
    """Counts the BPE tokens of one piece while reading it byte by byte."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        letters = byte_alphabet()
        self.ranks, self.texts, self.children, self.token_at = {}, {}, [{}], [-1]
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        for word, token in vocabulary.items():
            if all(c in letters for c in word):
                self._add(bytes(letters[c] for c in word), token)
        self.bytes = {text[0]: token for token, text in self.texts.items() if len(text) == 1}
        self._forget()

    def _add(self, text, token):
        node = 0
        for byte in text:
            if byte not in self.children[node]:
                self.children[node][byte] = len(self.children)
                self.children.append({})
                self.token_at.append(-1)
            node = self.children[node][byte]
        self.token_at[node], self.texts[token] = token, text

    def _forget(self):
        # A state lists its open tokens: the token before, the node reached, the count relative to now.
        self.moves, self.numbers, self.states, self.neighbours = {}, {}, [], {}
        self._number(((-1, 0, 0),))

    def _number(self, state):
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def merge(self, text: bytes) -> list[int]:
        """Encode by merging the pair of lowest rank until none is left."""
        tokens = [self.bytes[b] for b in text]
        while len(tokens) > 1:
            found = [(*self.ranks[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.ranks]
            if not found:
                break
            _, merged, i = min(found)
            tokens[i : i + 2] = [merged]
        return tokens

    def _may_follow(self, left, right):
        pair = left, right
        if pair not in self.neighbours:
            self.neighbours[pair] = left < 0 or self.merge(self.texts[left] + self.texts[right]) == [left, right]
        return self.neighbours[pair]

    def _compile(self, number, byte):
        """The transition from a state on a byte: the next state and the change in the count."""
        still_open, closed = [], None
        for before, node, count in self.states[number]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token_at[node]
            if closed is None and token >= 0 and self._may_follow(before, token):
                closed = token, count + 1
            if self.children[node]:
                still_open.append((before, node, count))
        token, change = closed
        state = tuple((before, node, count - change) for before, node, count in still_open)
        return self._number((*state, (token, 0, 0))), change

    def count(self, piece: bytes) -> int:
        state = total = 0
        moves = self.moves
        for byte in piece:
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._compile(state, byte)
            state, change = move
            total += change
        return total

    def counts(self, pieces: list[bytes]) -> list[int]:
        if len(self.states) > _STATES_KEPT:
            self._forget()
        return [self.count(piece) for piece in pieces]


@cache
def _compiled(tokenizer_json: str):
    """The counter of a tokenizer, compiled once in each worker, and its added tokens."""
    rules = json.loads(tokenizer_json)
    transducer = CountTransducer(rules["model"]["vocab"], rules["model"]["merges"])
    return spans.Remembered(transducer.counts), [t["content"] for t in rules["added_tokens"]]


def read_tokenizer(path: str) -> str:
    """The tokenizer's file as text; only plain byte-level BPE is taken."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    rules = json.loads(text)
    splitter = rules.get("pre_tokenizer") or {}
    plain = rules["model"]["type"] == "BPE" and not rules["normalizer"] and not rules["model"].get("ignore_merges")
    if not (plain and splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter["add_prefix_space"]):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def cut_at(data, offsets, marks: list[str]):
    """Cut texts at every occurrence of the marks: the parts' bytes and offsets, each text's first part."""
    raw = data.tobytes()
    marks = [m.encode() for m in marks if m.encode() in raw]
    if not marks:
        return data, offsets, np.arange(len(offsets))
    parts, firsts = [], [0]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        cut = [raw[a:b]]
        for mark in marks:
            cut = [x for part in cut for x in part.split(mark)]
        parts += cut
        firsts.append(len(parts))
    ends = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), np.uint8), ends, np.array(firsts)


def count_tokens(documents: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens",
                 keep: list[str] | None = None) -> DataFrame:
    """The documents (columns ``keep``, or all) with the number of tokens of each text in ``into``.

    ``tokenizer`` is the path, on the Spark driver, of a byte-level BPE tokenizer in JSON form. An
    added token written out in a text counts as one token. A null or empty text has none; repeated
    rows are counted each on its own; texts are counted whole, whatever their length.
    """
    rules = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def prepare():
        pieces, added = _compiled(rules.value)

        def measure(data, offsets):
            data, ends, firsts = cut_at(data, offsets, added)
            starts, bounds = split_pieces(data, ends)
            counts, inverse = pieces.values(data, starts, np.append(starts[1:], len(data)))
            total = spans.per_text(np.array(counts, np.int64)[inverse], bounds[firsts])
            return pa.array(total + np.diff(firsts) - 1)

        return measure

    return with_text_column(documents, text, into, "long", prepare, keep)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the length of a training window."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
