"""NumPy helpers that cut the texts of an Arrow column into spans and compare spans by hash.

Texts are handled in runs of a few megabytes, laid end to end in one byte array, so that the work
on many short texts is one vectorized pass and the memory of a task stays bounded by the run size
(or by the longest single text). Spans are compared by a 64-bit hash of their bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
IS_GAP = np.zeros(256, bool)
IS_GAP[[32, 9, 10, 11, 12, 13]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_runs(column, run_bytes: int = RUN_BYTES):
    """Yield (rows, bytes, offsets) of consecutive texts; a null text counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data, offsets, is_gap=IS_GAP):
    """Starts and ends of the words of each text, and where each text's words begin in them.

    ``is_gap`` tells for each byte whether it separates words.
    """
    solid = ~is_gap[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    inner = solid[1:] & solid[:-1] & ~cut[1:-1]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~inner
    stops[:-1] &= ~inner
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * RUN_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each span, from one running sum over all codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    inverse = _power(_BASE_INVERSE, len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data, starts, ends) -> np.ndarray:
    """64-bit hash of the bytes of each span."""
    return rolling(_BYTE_CODES[data], starts, ends)


def distinct(hashes: np.ndarray):
    """Distinct hashes, the first position of each, and each position's index among them."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    inverse = np.empty(len(ranked), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return ranked[new], order[new], inverse


def repeated(hashes: np.ndarray) -> np.ndarray:
    """True where a hash occurs at least twice."""
    _, _, inverse = distinct(hashes)
    return np.bincount(inverse)[inverse] > 1 if len(hashes) else np.zeros(0, bool)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i+1]] for each text i."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class Remembered:
    """Values of distinct spans, computed once in a worker and kept for later runs and tasks.

    ``compute`` takes a list of byte strings and returns their values in order. When more than
    ``most`` values are held, all are forgotten and computed again as they are met.
    """

    def __init__(self, compute, most: int = 600_000):
        self.compute, self.most, self.known = compute, most, {}

    def values(self, data, starts, ends):
        """The values of the distinct spans, and each span's index among them."""
        hashes, first, inverse = distinct(span_hashes(data, starts, ends))
        if len(self.known) > self.most:
            self.known = {}
        known, keys = self.known, hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        if new:
            at = first[new]
            found = self.compute([data[a:b].tobytes() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            known.update(zip((keys[i] for i in new), found, strict=True))
        return [known[key] for key in keys], inverse
