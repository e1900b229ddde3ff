"""Language-model scores from a hierarchical Pitman-Yor model, sampled by Gibbs over the corpus.

Every word is drawn in the restaurant of its context, the word before it; each has one of its own.
A context's tables are customers of the restaurant that all contexts share, whose own base is uniform
over the words of the training texts and one for all others. How a restaurant seats the customers of a
word is told by the number of tables; a sweep draws it anew for every word and context given the rest.
The predictive probabilities of several sweeps are averaged.

Texts are turned into blocks of words. Pairs of a word and its context are dealt to buckets by both, so
that a common word is spread over all of them. A pair that occurs once always has one table: only the
others are seated again in each sweep. What a word has in total, as a word and as a context, is kept in
homes of words, where the buckets' sums for it meet and from where the buckets hear of it.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flowguard.functions.shipping import ship_package
from flowguard.llm import spans
from flowguard.llm.ordering import remove_run
from flowguard.llm.packing import I4, I8, firsts, packed, packed_rising, parts, unpacked, unpacked_rising
from flowguard.session import run_dir, write_table

#: Discount and strength of the shared restaurant, and of those of the contexts.
SHARED, CONTEXT = (0.5, 10.0), (0.8, 50.0)
WARM_SWEEPS, KEPT_SWEEPS = 2, 3
FEW_CUSTOMERS = 5
DRAWN_TOGETHER = 1 << 20
PAIRS_PER_BUCKET, WORDS_PER_HOME = 1_000_000, 500_000
_END = np.uint64(0x5851F42D4C957F2D)
#: What a home holds of each word: its customers and those of its restaurant as a context, the pairs among
#: each that occur once, and its tables in the shared restaurant; then three columns for each kept sweep.
_KNOWN, _CUSTOMERS, _ONCE, _ONCE_AFTER, _SHARED, _FIXED = range(6)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series after a shift."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7) - np.log(shift)


def draw_tables(draw, customers, strength, discount):
    """Tables that so many customers take in a Chinese restaurant, one draw for each entry.

    Customers come in groups of as many as are seated. Each has drawn how many tables there may be at most
    before it opens one itself. Who does so follows from the tables before the group, then from those and
    the ones that the group opens, until nothing changes.
    """
    tables = np.ones(len(customers), np.int64)
    seated, left = tables.copy(), np.flatnonzero(customers > 1)
    while len(left):
        size = np.minimum(np.minimum(seated[left], customers[left].astype(np.int64) - seated[left]), max(1, DRAWN_TOGETHER // len(left)))
        ends = np.cumsum(size)
        entry = np.repeat(np.arange(len(left)), size)
        before = (seated[left] - ends + size)[entry] + np.arange(ends[-1])
        a = strength[left][entry]
        most = (draw.random(len(entry)) * (a + before) - a) / discount
        first = tables[left][entry]
        so_far, opened = first, np.zeros(len(entry) + 1, np.int64)
        while True:
            np.cumsum(most < so_far, out=opened[1:])
            now = first + opened[:-1] - opened[ends - size][entry]
            if np.array_equal(now, so_far):
                break
            so_far = now
        tables[left] += opened[ends] - opened[ends - size]
        seated[left] += size
        left = left[seated[left] < customers[left]]
    return tables.astype(float)


def _drawn_exactly(draw, customers, others, base, restaurant):
    """Tables of words with so few ``customers`` that the chances of all numbers can be listed."""
    discount, strength = restaurant
    ways = [1.0]  # of seating the customers at one table, at two and so on
    for n in range(1, customers):
        ways = [stay * (n - discount * (t + 1)) + more for t, (stay, more) in enumerate(zip([*ways, 0.0], [0.0, *ways]))]
    chances = np.empty((customers, len(base)))
    chances[0] = ways[0]
    for t in range(1, customers):
        chances[t] = chances[t - 1] * (ways[t] / ways[t - 1]) * (strength + discount * (others + t)) * base
    chances = np.cumsum(chances, axis=0)
    return 1.0 + (draw.random(len(base)) * chances[-1] > chances[:-1]).sum(0)


def resample_tables(draw, tables, customers, others, base, restaurant):
    """One Gibbs step: new numbers of tables, given the restaurant's other tables and the base chance.

    With many customers, a draw from a plain restaurant of matching strength is accepted by the ratio of
    the posterior to it, which depends on the numbers of tables alone.
    """
    discount, strength = restaurant
    new, many = tables.copy(), np.flatnonzero(customers > FEW_CUSTOMERS)
    for few in range(2, FEW_CUSTOMERS + 1):
        at = np.flatnonzero(customers == few)
        new[at] = _drawn_exactly(draw, few, others[at], base[at], restaurant)
    c, h, old = customers[many].astype(float), base[many], tables[many]
    rest = strength + discount * others[many]
    a = np.maximum(rest * h, 1e-3)
    for _ in range(4):
        likely = 1 + a / discount * ((1 + c / a) ** discount - 1)
        a = (a + np.maximum((rest + discount * likely) * h - discount * likely, 1e-3)) / 2
    drawn = draw_tables(draw, c, a, discount)
    weight = lambda t: (t - 1) * np.log(h) + log_gamma(rest / discount + t) - log_gamma(a / discount + t)
    accepted = np.log(draw.random(len(many))) < weight(drawn) - weight(old)
    new[many] = np.where(accepted, drawn, old)
    return new


def _block_rows(batch):
    held = batch["held_out"].to_numpy(zero_copy_only=False)
    for rows, data, offsets in spans.text_runs(batch["text"]):
        data = spans.LOWER[data]
        starts, ends, bounds = spans.words(data, offsets)
        # Every text ends in a token of its own, which is also the context of the first word.
        words = np.insert(spans.span_hashes(data, starts, ends), bounds[1:], _END)
        vocabulary, tokens, counts = np.unique(words, return_inverse=True, return_counts=True)
        ranks = np.empty(len(counts), np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        yield {"block": uuid.uuid4().hex, "ids": batch["id"][rows.start : rows.stop].to_pylist(), "held": held[rows].tolist(),
               "ends": (bounds[1:] + np.arange(1, len(bounds))).tolist(), "tokens": packed(ranks[tokens], I4), "words": packed_rising(vocabulary),
               "ranks": packed(ranks, I4), "word_counts": packed(counts, I4), "end_word": int(ranks[np.searchsorted(vocabulary, _END)]),
               "n_tokens": len(tokens), "n_words": len(vocabulary)}


def _blocks(documents, key, text):
    kind = documents.schema[key].dataType.simpleString()
    schema = f"block string, ids array<{kind}>, held array<boolean>, ends array<long>, tokens binary, words binary, ranks binary, word_counts binary, end_word long, n_tokens long, n_words long"
    chosen = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 10 == 0, F.lit(True))
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), chosen.alias("held_out"))
    arrow = to_arrow_schema(documents.sparkSession.createDataFrame([], schema).schema)

    def built(batches):
        for batch in batches:
            for row in _block_rows(batch):
                yield pa.RecordBatch.from_pylist([row], schema=arrow)

    return rows.mapInArrow(built, schema)


def _numbers(blocks, bits):
    """The number of each of a block's words, the same in all blocks: its home and its rank there by frequency.

    Words are told from their hashes; common ones have small numbers, which take less room.
    """
    schema = pa.schema([("home", pa.int64()), ("block", pa.string()), ("words", pa.binary()), ("counts", pa.binary())])

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpacked_rising(row["words"]), unpacked(row["word_counts"], I4)
                yield pa.RecordBatch.from_pylist([{"home": home, "block": row["block"], "words": packed_rising(words[a:b]), "counts": packed(counts[a:b], I4)}
                                                  for home, a, b in parts(words, bits)], schema=schema)

    def number(table):
        words = [unpacked_rising(w) for w in table["words"].to_pylist()]
        _, places = np.unique(np.concatenate(words), return_inverse=True)
        order = np.argsort(-np.bincount(places, np.concatenate([unpacked(c, I4) for c in table["counts"].to_pylist()])), kind="stable")
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.arange(len(order)) + (table["home"][0].as_py() << 32)
        split = np.split(numbers[places], np.cumsum([len(w) for w in words])[:-1])
        return pa.table({"home": table["home"], "block": table["block"], "numbers": pa.array([packed(n, I8) for n in split], pa.binary())})

    cells = blocks.select("block", "words", "word_counts").mapInArrow(cut, "home long, block string, words binary, counts binary")
    return cells.groupBy("home").applyInArrow(number, "home long, block string, numbers binary")


def _in_order(table, by, column):
    """The binary values of a column, ordered by another."""
    return table.select([by, column]).combine_chunks().sort_by(by)[column].to_pylist()


def _pairs(row, numbers, bits):
    """The distinct pairs of a block: word, context, training count, bucket, and the pair of each token."""
    ranks = np.empty(len(numbers), np.int64)
    ranks[unpacked(row["ranks"], I4)] = np.argsort(np.argsort(numbers))
    tokens, numbers = ranks[unpacked(row["tokens"], I4)], np.sort(numbers)
    before = np.append(ranks[row["end_word"]], tokens[:-1])
    keys, pair = np.unique(tokens * len(numbers) + before, return_inverse=True)
    word, context = (numbers[place] for place in np.divmod(keys, len(numbers)))
    trained = np.repeat(~np.array(row["held"]), np.diff([0, *row["ends"]]))
    return word, context, np.bincount(pair[trained], minlength=len(keys)), (_pair_hash(word, context) >> np.uint64(40)).astype(np.int64) >> (24 - bits), pair


def _pair_hash(word, context):
    return spans.mix(word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + spans.mix(context.astype(np.uint64)))


def _numbers_of(replies):
    """The numbers of a block's words, in the order of their hashes."""
    return np.concatenate([unpacked(n, I8) for n in _in_order(replies, "home", "numbers")])


def _dealt(bucket, chosen):
    """The places of the chosen pairs in each bucket."""
    order = np.flatnonzero(chosen)[np.argsort(bucket[chosen], kind="stable")]
    edges = np.append(firsts(bucket[order]), len(order))
    return [order[a:b] for a, b in zip(edges[:-1], edges[1:])]


_WORD_COLUMNS = ["block", "held", "ends", "tokens", "ranks", "end_word"]


def _cells(blocks, replies, bits):
    """Each block's pairs and their counts, dealt to the buckets."""
    schema = pa.schema([("bucket", pa.int64()), ("block", pa.string()), *((name, pa.binary()) for name in ("words", "contexts", "counts"))])

    def deal(block, replies):
        row = block.to_pylist()[0]
        word, context, counts, bucket, _ = _pairs(row, _numbers_of(replies), bits)
        return pa.Table.from_pylist([{"bucket": int(bucket[at[0]]), "block": row["block"], "words": packed_rising(word[at]), "contexts": packed(context[at], I8),
                                      "counts": packed(counts[at], I4)} for at in _dealt(bucket, np.ones(len(word), bool))], schema=schema)

    return blocks.select(*_WORD_COLUMNS).groupBy("block").cogroup(replies.groupBy("block")) \
        .applyInArrow(deal, "bucket long, block string, words binary, contexts binary, counts binary")


def _all_counts(replies, bucket):
    """The training counts of a block's pairs in all blocks."""
    replies = replies.filter(pc.is_valid(replies["totals"]))
    counts = np.empty(len(bucket), np.int64)
    counts[np.argsort(bucket, kind="stable")] = np.concatenate([unpacked(t, I4) for t in _in_order(replies, "bucket", "totals")])
    return counts


def _cell_pairs(cells):
    return np.concatenate([unpacked_rising(c["words"]).astype(np.int64) for c in cells]), np.concatenate([unpacked(c["contexts"], I8) for c in cells])


STATE = "bucket long, home long, heads binary, sums binary, words binary, contexts binary, counts binary, tables binary, kept binary, block string, totals binary, places binary"
_STATE = pa.schema([("bucket", pa.int64()), ("home", pa.int64()), *((name, pa.binary()) for name in ("heads", "sums", "words", "contexts", "counts", "tables", "kept")), ("block", pa.string()), ("totals", pa.binary()), ("places", pa.binary())])


def _heads(words, contexts):
    """All numbers that occur among words and contexts, and the places of both in them."""
    heads, at = np.unique(np.concatenate([words, contexts]), return_inverse=True)
    return heads, at[: len(words)], at[len(words) :]


def _sums(n, at, *values):
    """Sums of values over pairs, for each of ``n`` words or contexts; ``at`` tells which is a pair's."""
    return [np.bincount(at, v, n).astype(np.int64) for v in values]


def _to_homes(heads, columns):
    """Rows for the homes of ascending numbers, with a matrix of sums."""
    homes = heads >> 32
    edges = np.append(firsts(homes), len(heads))
    return [{"home": int(homes[a]), "heads": packed_rising(heads[a:b]), "sums": packed(np.stack([c[a:b] for c in columns]), I8)} for a, b in zip(edges[:-1], edges[1:])]


def _seated(cells):
    """For each bucket, its pairs that occur more than once, each at one table, and what it adds to the homes;
    and for each block the counts of its pairs in all blocks, and where the bucket keeps those that occur more than once."""
    def seat(table):
        bucket, cells = table["bucket"][0].as_py(), table.to_pylist()
        words, contexts = _cell_pairs(cells)
        _, first, pair = spans.distinct(_pair_hash(words, contexts))
        own = [unpacked(c["counts"], I4) for c in cells]
        counts = np.bincount(pair, np.concatenate(own)).astype(np.int64)
        words, contexts = words[first], contexts[first]
        again = np.flatnonzero(counts > 1)
        again = again[np.lexsort((contexts[again], words[again]))]
        place = np.full(len(counts), -1)
        place[again] = np.arange(len(again))
        ends = np.cumsum([len(c) for c in own])[:-1]
        replies = [{"bucket": bucket, "block": c["block"], "totals": packed(t, I4), "places": packed_rising(at[at >= 0])}
                   for c, t, at in zip(cells, np.split(counts[pair], ends), np.split(place[pair], ends))]
        heads, word, context = _heads(words[again], contexts[again])
        state = {"bucket": bucket, "heads": packed_rising(heads), "words": packed_rising(word), "contexts": packed(context, I8), "counts": packed(counts[again], I8),
                 "tables": packed(np.ones(len(again)), I8), "kept": packed(np.zeros(len(again)), I8)}
        heads, word, context = _heads(words[counts > 0], contexts[counts > 0])
        counts = counts[counts > 0]
        known, alone = _sums(len(heads), word, counts, counts == 1)
        customers, alone_after = _sums(len(heads), context, counts, counts == 1)
        return pa.Table.from_pylist([state, *_to_homes(heads, [known, customers, alone, alone_after]), *replies], schema=_STATE)

    return cells.groupBy("bucket").applyInArrow(seat, STATE)


def _read_pairs(row):
    """A bucket's pairs: the places of their words and contexts in its ``heads``, counts, tables and kept sums."""
    return unpacked_rising(row["words"]).astype(np.int64), *(unpacked(row[name], I8) for name in ("contexts", "counts", "tables", "kept"))


def _matrix(row, name="sums"):
    heads = unpacked_rising(row["heads"]).astype(np.int64)
    return heads, unpacked(row[name], I8).reshape(-1, len(heads)) if len(heads) else np.zeros((_FIXED, 0), np.int64)


HOME = "bucket long, home long, heads binary, sums binary, totals array<double>"
_HOME = pa.schema([("bucket", pa.int64()), ("home", pa.int64()), ("heads", pa.binary()), ("sums", pa.binary()), ("totals", pa.list_(pa.float64()))])


def _first_homes(seated):
    """Every home's words with their fixed sums; a word that was trained on has one table in the shared restaurant."""
    def add_up(table):
        rows = [_matrix(row) for row in table.to_pylist()]
        heads, at = np.unique(np.concatenate([h for h, _ in rows]), return_inverse=True)
        sums = [np.bincount(at, np.concatenate([m[c] for _, m in rows]), len(heads)).astype(np.int64) for c in range(4)]
        shared = np.minimum(sums[_KNOWN], 1)
        totals = [float(x) for x in (sums[_KNOWN].sum(), shared.sum(), 0, shared.sum())]
        return pa.Table.from_pylist([{"home": table["home"][0].as_py(), "heads": packed_rising(heads), "sums": packed(np.stack([*sums, shared]), I8), "totals": totals}], schema=_HOME)

    return seated.select("home", "heads", "sums").groupBy("home").applyInArrow(add_up, HOME)


def _totals(homes):
    """Training tokens, distinct words, tables and shared tables of all homes."""
    return [value or 0.0 for value in homes.select([F.sum(F.get("totals", F.lit(i))) for i in range(4)]).first()]


def _visited(homes, state, totals, seed, keep):
    """The homes after a sweep of the shared restaurant, and for each bucket the sums of its words.

    A home learns from the buckets how many tables its words have in all contexts, and how many its own
    restaurants have.
    """
    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, contexts, _, tables, _ = _read_pairs(row)
                heads = unpacked_rising(row["heads"]).astype(np.int64)
                sums = [*_sums(len(heads), words, tables), *_sums(len(heads), contexts, tables)]
                yield pa.RecordBatch.from_pylist([{"bucket": row["bucket"], **part} for part in _to_homes(heads, sums)], schema=asked_schema)

    asked_schema = pa.schema([f for f in _HOME if f.name != "totals"])

    def visit(home, asked):
        row, asked = home.to_pylist()[0], asked.to_pylist()
        heads, sums = _matrix(row)
        tables, after = sums[_ONCE].copy(), sums[_ONCE_AFTER].copy()
        places = []
        for part in asked:
            numbers, (own, own_after) = _matrix(part)
            places.append(np.searchsorted(heads, numbers))
            tables[places[-1]] += own
            after[places[-1]] += own_after
        start = np.minimum(sums[_SHARED], tables).astype(float)
        base = np.full(len(heads), 1 / (totals[1] + 1))
        shared = resample_tables(np.random.default_rng([seed, row["home"]]), start, tables, totals[3] - start, base, SHARED).astype(np.int64)
        shared = np.where(tables > 0, shared, 0)
        now = np.stack([after, tables, shared])
        sums = np.concatenate([sums[:_SHARED], [shared], sums[_FIXED:], *[now] * keep])
        found = [float(x) for x in (sums[_KNOWN].sum(), (sums[_KNOWN] > 0).sum(), tables.sum(), shared.sum())]
        return pa.Table.from_pylist([{"home": row["home"], "heads": row["heads"], "sums": packed(sums, I8), "totals": found},
                                     *({"bucket": part["bucket"], "home": row["home"], "sums": packed(now[:, at], I8)} for part, at in zip(asked, places))], schema=_HOME)

    asked = state.mapInArrow(cut, "bucket long, home long, heads binary, sums binary")
    return homes.groupBy("home").cogroup(asked.groupBy("home")).applyInArrow(visit, HOME)


def _shared_chance(tables, shared, totals):
    """Chance of a word in the shared restaurant, from its customers and tables there."""
    discount, strength = SHARED
    _, vocabulary, all_tables, all_shared = totals
    return (tables - discount * shared + (strength + discount * all_shared) / (vocabulary + 1)) / (strength + all_tables)


def _swept(state, replies, totals, seed, keep):
    """Draw the tables of all pairs anew; add up the last ones if they are to be averaged."""
    def sweep(known, sums):
        if not known.num_rows:
            return _STATE.empty_table()
        row = known.to_pylist()[0]
        words, contexts, counts, tables, kept = _read_pairs(row)
        answers = [unpacked(s, I8).reshape(3, -1) for s in _in_order(sums, "home", "sums")]
        after, seated, shared = np.concatenate([np.zeros((3, 0), np.int64), *answers], axis=1)
        now = resample_tables(np.random.default_rng([seed, row["bucket"]]), tables.astype(float), counts, after[contexts] - tables,
                              _shared_chance(seated[words], shared[words], totals), CONTEXT)
        return pa.Table.from_pylist([row | {"tables": packed(now, I8), "kept": packed(kept + keep * tables, I8)}], schema=_STATE)

    return state.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInArrow(sweep, STATE)


def _pair_replies(places, state):
    """For each block's pairs that occur more than once, their numbers of tables in the kept sweeps, added up."""
    def answer(asked, known):
        if not asked.num_rows:
            return pa.table({"block": asked["block"], "bucket": asked["bucket"], "tables": pa.array([], pa.binary())})
        row = known.to_pylist()[0]
        sums = unpacked(row["tables"], I8) + unpacked(row["kept"], I8)
        found = [packed(sums[unpacked_rising(at).astype(np.int64)], I4) for at in asked["places"].to_pylist()]
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "tables": pa.array(found, pa.binary())})

    state = state.select("bucket", "tables", "kept")
    return places.groupBy("bucket").cogroup(state.groupBy("bucket")).applyInArrow(answer, "block string, bucket long, tables binary")


def _word_replies(numbers, homes):
    """For each block's words, what their home holds of them; zeros for words not trained on.

    There are rows for the customers as a word and as a context, then for the context's tables, the
    word's, and those it has in the shared restaurant, in each kept sweep: the first in full and the
    others as changes.
    """
    def answer(asked, known):
        heads, sums = _matrix(known.to_pylist()[0]) if known.num_rows else (np.zeros(0, np.int64), np.zeros((_FIXED + 3 * KEPT_SWEEPS, 0), np.int64))
        sweeps = np.diff(sums[_FIXED:].reshape(KEPT_SWEEPS, -1), axis=0, prepend=0).reshape(3 * KEPT_SWEEPS, -1)
        sums, out = np.concatenate([sums[: _CUSTOMERS + 1], sweeps]), []
        sums = np.column_stack([sums, np.zeros(len(sums), np.int64)])
        for words in asked["numbers"].to_pylist():
            words = unpacked(words, I8)
            at = np.searchsorted(heads, words)
            at[np.append(heads, -1)[at] != words] = len(heads)
            out.append(packed(sums[:, at], I8))
        return pa.table({"block": asked["block"], "home": asked["home"], "numbers": asked["numbers"], "sums": pa.array(out, pa.binary())})

    return numbers.groupBy("home").cogroup(homes.groupBy("home")).applyInArrow(answer, "block string, home long, numbers binary, sums binary")


def _scores(blocks, replies, bits, kind, totals):
    trained, vocabulary = totals[-1][:2]
    discount, strength = CONTEXT
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(block, answers):
        row = block.select(_WORD_COLUMNS).to_pylist()[0]
        of_words = answers.filter(pc.is_valid(answers["numbers"]))
        numbers = _numbers_of(of_words)
        sums = np.concatenate([unpacked(s, I8).reshape(2 + 3 * KEPT_SWEEPS, -1) for s in _in_order(of_words, "home", "sums")], axis=1)[:, np.argsort(numbers)]
        word, context, _, bucket, pair = _pairs(row, numbers, bits)
        counts = _all_counts(answers, bucket)
        chance = np.where(counts > 0, counts - discount, 0)
        if places := _dealt(bucket, counts > 1):
            tables = np.concatenate([unpacked(t, I4) for t in _in_order(answers.filter(pc.is_valid(answers["tables"])), "bucket", "tables")])
            chance[np.concatenate(places)] -= discount * (tables / KEPT_SWEEPS - 1)
        numbers = np.sort(numbers)
        word, context = np.searchsorted(numbers, word), np.searchsorted(numbers, context)
        sweeps = np.cumsum(sums[2:].reshape(KEPT_SWEEPS, 3, -1), axis=0)
        for (after, tables, shared), seen in zip(sweeps, totals):
            chance += (strength + discount * after[context]) * _shared_chance(tables, shared, seen)[word] / len(totals)
        chance /= strength + sums[_CUSTOMERS][context]
        known, bounds = sums[_KNOWN][word], np.append(0, row["ends"]).astype(np.int64)
        plain = np.log10((known + 0.1) / (trained + 0.1 * (vocabulary + 1)))
        summed = lambda values: np.add.reduceat(values[pair], bounds[:-1])
        return pa.table({"doc_id": block["ids"].combine_chunks().flatten(), "held_out": row["held"], "n_tokens": np.diff(bounds), "n_known": summed((known > 0).astype(np.int64)),
                         "train_tokens": np.full(len(bounds) - 1, int(trained)), "base_score": summed(plain), "score": summed(np.log10(chance))})

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema)


def score_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Score every text with the model learnt from nine tenths of them, chosen by a hash of the key.

    Words are runs of anything but ASCII white space, with A-Z in lower case; every text ends in one
    more token, so a null or empty text has one. ``score`` is the log10 probability of all tokens,
    ``base_score`` that under smoothed word frequencies. A null key is held out; repeated rows are
    scored each and count each. With no training text at all, every word is as likely as any other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    blocks = write_table(_blocks(documents, key, text), run_dir(spark, "blocks"))
    tokens, words = (n or 0 for n in blocks.agg(F.sum("n_tokens"), F.sum("n_words")).first())
    bits, home_bits = min(24, int(tokens // PAIRS_PER_BUCKET).bit_length()), int(words // WORDS_PER_HOME).bit_length()
    numbers = write_table(_numbers(blocks, home_bits), run_dir(spark, "word_numbers"))
    folder = run_dir(spark, "seating")
    seated = write_table(_seated(_cells(blocks, numbers, bits)), run_dir(spark, "first_seating"))
    homes_folder = run_dir(spark, "homes")
    state, homes = seated.where("words is not null"), write_table(_first_homes(seated.where("home is not null")), homes_folder)
    answers = seated.where("block is not null")
    totals = [_totals(homes)]
    for sweep in range(WARM_SWEEPS + KEPT_SWEEPS):
        keep = sweep >= WARM_SWEEPS
        last, homes_folder = homes_folder, run_dir(spark, "homes")
        visited = write_table(_visited(homes, state, totals[-1], seed + sweep, keep), homes_folder)
        remove_run(spark, last)
        homes = visited.where("bucket is null")
        totals = [*(totals if sweep > WARM_SWEEPS else []), _totals(homes)]
        if sweep < WARM_SWEEPS + KEPT_SWEEPS - 1:
            last, folder = folder, run_dir(spark, "seating")
            state = write_table(_swept(state, visited.where("bucket is not null"), totals[-1], seed + sweep, keep), folder)
            remove_run(spark, last)
    replies = _pair_replies(answers.select("bucket", "block", "places"), state).unionByName(_word_replies(numbers, homes), allowMissingColumns=True) \
        .unionByName(answers.select("block", "bucket", "totals"), allowMissingColumns=True)
    return _scores(blocks.select("ids", *_WORD_COLUMNS), replies, bits, documents.schema[key].dataType.simpleString(), totals)


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline scores of every document."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
