"""A transducer that cuts text into the pieces that a byte-level BPE tokenizer encodes one by one.

The split rule is that of the common byte-level vocabularies: English contractions, letters,
numbers or other signs with at most one space before them, and white space, whose last character
goes to the next piece or stands alone. It is compiled into a small deterministic machine over
character classes. Each transition says how the number of pieces changes, and where a piece starts.
Texts are cut into chunks; the map from every state at a chunk's start to the state at its end is
found for all chunks at once, the maps are composed by a parallel prefix scan, and every chunk is
then run from its true first state.
"""

import unicodedata
from functools import cache

import numpy as np

CHUNK = 128
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes; the letters that contractions need have classes of their own.
LETTER, NUMBER, BLANK, GAP, SIGN, QUOTE, SHORT, R, V, L, E, NONE = range(12)
_IS_LETTER = {LETTER, SHORT, R, V, L, E}
# What the open piece is. RUN_*: two or more white-space characters, ending in a space or another.
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, ONE_BLANK, ONE_GAP, RUN_BLANK, RUN_GAP, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)
_STATES = 12


def _transition(state: int, kind: int) -> tuple[int, int, int]:
    """Next state, pieces that start at this character, and the change in starts at the one before."""
    if kind == NONE:
        return state, 0, 0
    if kind in (BLANK, GAP):
        if state in (ONE_BLANK, ONE_GAP, RUN_BLANK, RUN_GAP):
            return (RUN_BLANK if kind == BLANK else RUN_GAP), 0, 0
        return (ONE_BLANK if kind == BLANK else ONE_GAP), 1, 0
    to = IN_LETTERS if kind in _IS_LETTER else IN_NUMBERS if kind == NUMBER else IN_SIGNS
    if state in (ONE_BLANK, RUN_BLANK):  # the space belongs to this piece
        return to, 0, int(state == RUN_BLANK)
    if state == QUOTED and kind == SHORT:
        return FRESH, 0, 0
    if state == QUOTED and kind in (R, V, L):
        return {R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 1, 0
    if (state, kind) in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)):
        return FRESH, 0, -1
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        state = IN_LETTERS
    if state == QUOTED:
        state = IN_SIGNS
    if state == to:
        return to, 0, 0
    return (QUOTED if kind == QUOTE else to), 1, int(state == RUN_GAP)


@cache
def _tables():
    """Class of every code point, and the machine; symbols from 12 on begin a new text."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    for point in range(0x110000):
        major = unicodedata.category(chr(point))[0]
        if major in "LN":
            kinds[point] = LETTER if major == "L" else NUMBER
    kinds[_SPACES] = GAP
    kinds[32], kinds[ord("'")] = BLANK, QUOTE
    for letters, kind in (("stmd", SHORT), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in letters]] = kind
    steps = [[_transition(s, k) for s in range(_STATES)] for k in range(12)]
    steps += [[_transition(FRESH, k)] * _STATES for k in range(12)]
    table = np.array(steps)
    return kinds, table[..., 0].astype(np.intp).ravel(), table[..., 1].astype(np.int8).ravel(), table[..., 2].astype(np.int8).ravel()


def _symbols(data, offsets):
    """Byte position and machine symbol of every character."""
    kinds = _tables()[0]
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[at]
    symbols = kinds[:128][first & 0x7F]
    if len(wide := np.flatnonzero(first >= 0x80)):
        pos, lead = at[wide], first[wide].astype(np.int64)
        byte = lambda k: (data[np.minimum(pos + k, len(data) - 1)] & 0x3F).astype(np.int64)
        two = (lead & 0x1F) << 6 | byte(1)
        three = (lead & 0x0F) << 12 | byte(1) << 6 | byte(2)
        four = (lead & 0x07) << 18 | byte(1) << 12 | byte(2) << 6 | byte(3)
        symbols[wide] = kinds[np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, np.minimum(four, 0x10FFFF)))]
    begins = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
    symbols[begins] += 12
    return at, symbols


def _chunk_maps(columns, following):
    """State at each chunk's end for every state at its start.

    Most chunks forget their first state within a few characters; from there one state is followed.
    """
    n_chunks = columns.shape[1]
    one = np.zeros(n_chunks, np.intp)
    open_chunks, maps = np.arange(n_chunks), np.tile(np.arange(_STATES), (n_chunks, 1))
    for k, column in enumerate(columns):
        column = column * np.intp(_STATES)
        one = following[column + one]
        if len(open_chunks):
            maps = following[column[open_chunks, None] + maps]
            if k % 4 == 3:
                same = (maps == maps[:, :1]).all(1)
                one[open_chunks[same]] = maps[same, 0]
                open_chunks, maps = open_chunks[~same], maps[~same]
    whole = np.repeat(one[:, None], _STATES, 1)
    whole[open_chunks] = maps
    return whole


def _compose_before(maps):
    """For each chunk, the map of all chunks before it, by a prefix scan over the chunks' maps."""
    total, reach = maps.copy(), 1
    while reach < len(total):
        total[reach:] = np.take_along_axis(total[reach:], total[:-reach], 1)
        reach *= 2
    return np.vstack([np.arange(_STATES)[None], total[:-1]])


def split_pieces(data, offsets):
    """Start of every piece in the bytes, and where each text's pieces begin among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    at, symbols = _symbols(data, offsets)
    _, following, starts_here, starts_before = _tables()
    n_chunks = -(-len(symbols) // CHUNK)
    rows = np.full((n_chunks, CHUNK), NONE, np.uint8)
    rows.ravel()[: len(symbols)] = symbols
    columns = np.ascontiguousarray(rows.T)
    state = _compose_before(_chunk_maps(columns, following))[:, FRESH].astype(np.intp)
    moves = np.empty((CHUNK, n_chunks), np.int16)
    for k, column in enumerate(columns):
        move = column * np.intp(_STATES) + state
        moves[k] = move
        state = following[move]
    moves = moves.T.ravel()[: len(symbols)].astype(np.intp)
    starts = starts_here[moves]
    starts[:-1] += starts_before[moves[1:]]
    starts = at[starts > 0]
    return starts, np.searchsorted(starts, offsets)
