"""Quality rules on repetition inside a text.

A text is judged by how many of its characters lie inside word n-grams, or whole lines, that the
same text holds more than once. Rolling hashes give every window of a length in one pass; a longer
window can only repeat where the shortest one does, so longer lengths look at those places alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm import spans
from flowguard.llm.mapping import free_name, with_text_column

#: Most characters, as a share of those in words, that repeated windows of so many words may cover.
#: One line said twice in a text of a few sentences covers up to a quarter, and is no defect.
WINDOW_SHARES = {5: 0.30, 6: 0.29, 7: 0.28, 8: 0.27, 9: 0.26, 10: 0.25}
#: Most characters, as a share of those in words, that repeats of earlier lines may hold.
LINE_SHARE = 0.25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
KIND = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, window_shares: array<double>, line_share: double>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _windows(word_hashes, text_of_word, at, size):
    """Hash of the ``size`` words from each position, apart for each text; and which fit."""
    at = at[at + size <= len(word_hashes)]
    at = at[text_of_word[at] == text_of_word[at + size - 1]]
    return at, spans.rolling(word_hashes, at, at + size) ^ spans.mix(text_of_word[at].astype(np.uint64))


def _covered(n, at, size):
    """True for each of n words that lies in a window of ``size`` words starting in ``at``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def _as_struct(counts, window_shares, line_share):
    ends = pa.array(np.arange(len(window_shares) + 1) * window_shares.shape[1], pa.int32())
    arrays = [pa.array(c, pa.int64()) for c in counts]
    arrays += [pa.ListArray.from_arrays(ends, pa.array(window_shares.ravel(), pa.float64())), pa.array(line_share)]
    return pa.StructArray.from_arrays(arrays, [*COUNTS, "window_shares", "line_share"])


def _measure_run(data, offsets):
    starts, ends, bounds = spans.words(data, offsets)
    n_texts, n = len(offsets) - 1, len(starts)
    text_of_word = np.repeat(np.arange(n_texts), np.diff(bounds))
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[ends] - points[starts]
    hashes = spans.span_hashes(data, starts, ends)

    at, windows = _windows(hashes, text_of_word, np.arange(n), 3)
    twice = at[spans.repeated(windows)]
    word_chars = spans.per_text(chars, bounds)
    shares = np.zeros((n_texts, len(WINDOW_SHARES)))
    for i, size in enumerate(WINDOW_SHARES):
        at, windows = _windows(hashes, text_of_word, twice, size)
        inside = _covered(n, at[spans.repeated(windows)], size)
        shares[:, i] = spans.per_text(chars * inside, bounds) / np.maximum(word_chars, 1)

    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:] |= data == 10
    line_starts = np.flatnonzero(cut[:-1])
    line_ends = np.append(line_starts[1:], len(data))
    feeds = np.zeros(len(line_starts), np.int64)
    if len(line_starts):
        feeds = (data[line_ends - 1] == 10).astype(np.int64)
    first_word = np.searchsorted(starts, line_starts)
    line_chars = spans.per_text(chars, np.append(first_word, n)) if len(line_starts) else feeds
    filled = np.flatnonzero(np.append(first_word[1:], n) > first_word) if len(line_starts) else feeds
    text_of_line = np.searchsorted(offsets, line_starts[filled], "right") - 1
    line_hashes = spans.span_hashes(data, line_starts[filled], (line_ends - feeds)[filled])
    _, first, inverse = spans.distinct(line_hashes ^ spans.mix(text_of_line.astype(np.uint64)))
    later = np.ones(len(filled), bool)
    later[first] = False
    dup_lines = np.bincount(text_of_line[later], minlength=n_texts)
    dup_chars = np.bincount(text_of_line[later], line_chars[filled][later], minlength=n_texts)
    columns = [np.diff(bounds), word_chars, spans.per_text(_IS_SYMBOL[data], offsets), dup_lines,
               spans.per_text(_covered(n, twice, 3), bounds)]
    return columns, shares, dup_chars / np.maximum(word_chars, 1)


def measure_repetition(documents: DataFrame, text: str = "text", into: str = "repetition",
                       keep: list[str] | None = None) -> DataFrame:
    """The documents (columns ``keep``, or all) with the measures of each text in a struct ``into``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words inside
    windows of three words that the text holds twice or more; ``window_shares`` has, for each
    length of WINDOW_SHARES, the share of word characters inside repeated windows of so many
    words; ``line_share`` is that of lines equal to an earlier one. A null or empty text has zeros
    throughout; repeated rows are measured each on its own.
    """
    def prepare():
        return lambda data, offsets: _as_struct(*_measure_run(data, offsets))

    return with_text_column(documents, text, into, KIND, prepare, keep)


def verdict(measures: str = "repetition") -> tuple[Column, Column]:
    """Whether a text fails the base rule, and whether it is kept, from its measures.

    A text fails the base rule with under 50 words, or with over half of them inside repeated
    windows of three. Others are kept unless repeated windows or lines cover too large a share.
    """
    r = F.col(measures)
    failed = (r.n_words < MIN_WORDS) | (100 * r.n_repeat_words > MAX_REPEAT_PERCENT * r.n_words)
    over = r.line_share > LINE_SHARE
    for i, most in enumerate(WINDOW_SHARES.values()):
        over = over | (r.window_shares[i] > most)
    return failed, ~failed & ~over


def keep_unrepetitive(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the rules, each with its own columns only."""
    into = free_name(documents, "repetition")
    measured = measure_repetition(documents, text, into)
    return measured.where(verdict(into)[1]).select(*documents.columns)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    measured = measure_repetition(documents, keep=["doc_id"])
    failed, kept = verdict()
    shares = ["repetition.window_shares", "repetition.line_share"]
    return measured.select("doc_id", *[f"repetition.{c}" for c in COUNTS], failed.alias("base_failed"), kept.alias("kept"), *shares)
