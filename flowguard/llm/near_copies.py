"""Near-duplicate texts by BagMinHash: sketches of weighted word shingles, banded and then verified.

A text is the multiset of its runs of five words. BagMinHash gives every shingle a Poisson process of
points over weight and time, the same in all texts; the weights are cut into levels of doubling size,
[0,1), [1,2), [2,4), ..., each with a process of its own, so a shingle that occurs w times costs about
log w. A text sees the points below its shingle's weight, and its sketch holds the first point of each
of several streams. Two sketches agree in a stream with a probability equal to the weighted Jaccard
similarity. Points come in order of time and stop at the latest entry of the sketch so far.

Distinct texts whose sketches agree in a whole band are candidates. Sets of candidates are compared in
blocks of bounded size, and links are kept where the multisets themselves overlap enough. Copies of
one text are a single node throughout, and once texts are linked their other pairs are not compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm import spans
from flowguard.llm.components import connected_components
from flowguard.llm.mapping import free_name, with_text_column
from flowguard.session import broadcast_bounded, run_dir, write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 21, 6
STREAMS = BANDS * BAND_ROWS
#: Sketches that agree less than this are not compared in full: at 0.8, one in a million pairs does.
SKETCH_SIMILARITY = 0.62
#: Most texts compared with each other in one group.
BLOCK_TEXTS = 1000


def shingle_bags(data, offsets):
    """Distinct shingles of each text: hashes, counts, and where each text's shingles begin.

    A text of fewer than five words has one shingle of all its words.
    """
    starts, ends, bounds = spans.words(data, offsets)
    hashes = spans.span_hashes(data, starts, ends)
    sizes = np.diff(bounds)
    per_text = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), per_text)
    first = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + bounds[text]
    shingles = spans.rolling(hashes, first, np.minimum(first + SHINGLE_WORDS, bounds[text + 1]))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return shingles[at], np.diff(np.append(at, len(text))), np.searchsorted(text[at], np.arange(len(sizes) + 1))


def sketch(shingles, counts, bounds) -> np.ndarray:
    """The time of the first point in each stream, for every text; infinite for texts without words."""
    n_texts = len(bounds) - 1
    times = np.full(n_texts * STREAMS, np.inf)
    text = np.repeat(np.arange(n_texts), np.diff(bounds))
    levels = np.where(counts > 1, np.ceil(np.log2(counts)).astype(np.int64), 0) + 1
    entry = np.repeat(np.arange(len(counts)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    size = np.where(level > 0, low, 1.0)
    seed, text, weight = spans.mix(shingles[entry] + level.astype(np.uint64)), text[entry], counts[entry]
    time = np.zeros(len(entry))
    step = np.uint64(0)
    while len(seed):
        step += np.uint64(2)
        wait, place = spans.mix(seed + step), spans.mix(seed + step + np.uint64(1))
        time = time - np.log1p((wait >> np.uint64(11)) * -(2.0**-53)) / (STREAMS * size)
        stream = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(STREAMS)) >> np.uint64(32)
        height = low + np.floor((place >> np.uint64(32)) * 2.0**-32 * size)
        seen = height < weight
        np.minimum.at(times, (text * STREAMS + stream.astype(np.int64))[seen], time[seen])
        going = time < times.reshape(n_texts, STREAMS).max(1)[text]
        seed, text, weight, low, size, time = (x[going] for x in (seed, text, weight, low, size, time))
    return times.reshape(n_texts, STREAMS)


def _sketch_column():
    def measure(data, offsets):
        times = sketch(*shingle_bags(data, offsets))
        bits = times.view(np.uint64).reshape(-1, STREAMS)
        bands = np.zeros((len(times), BANDS), np.uint64)
        for row in range(BAND_ROWS):
            bands = spans.mix(bands * np.uint64(31) + bits[:, row::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
        filled = np.isfinite(times[:, 0])
        ends = np.append(0, np.cumsum(filled) * BANDS)
        brief = (spans.mix(bits) & np.uint64(0xFFFF)).astype("<u2")
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[filled].view(np.int64).ravel())),
            pa.array([row.tobytes() for row in brief], pa.binary())], ["bands", "brief"])

    return measure


def text_node(text: str):
    """A distinct text is known by a 64-bit hash of its content; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _agreement(pairs: DataFrame, briefs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches agree often enough to be worth a full comparison."""
    joined = pairs.join(briefs.select(F.col("node").alias("a"), F.col("brief").alias("x")), "a") \
        .join(briefs.select(F.col("node").alias("b"), F.col("brief").alias("y")), "b").select("a", "b", "x", "y")

    def agreeing(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, STREAMS) for c in "xy")
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(1) >= SKETCH_SIMILARITY))

    return joined.mapInArrow(agreeing, "a long, b long")


def _candidate_sets(sketches: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every text that shares a band with another, joined into sets.

    Each band's texts are linked to the least of them. Where a band has two texts only, that link is
    dropped if their sketches differ, which keeps chance meetings from chaining sets together.
    """
    spark = sketches.sparkSession
    members = sketches.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("node").alias("n")).where("a < b")
    sizes = write_table(sizes, run_dir(spark, "bands"))
    pairs = _agreement(sizes.where("n = 2").select("a", "b").distinct(), sketches)
    larger = sizes.where("n > 2").select("band", "a")
    # A text is linked to the least of its bands' first texts, and so are those: few links, the same sets.
    firsts = members.join(larger, "band").groupBy("node").agg(F.min("a").alias("a"), F.collect_set("a").alias("firsts"))
    stars = firsts.select("a", F.explode(F.array_union("firsts", F.array("node"))).alias("b")).where("a <> b").distinct()
    return connected_components(pairs.union(stars))


class _Classes:
    """Disjoint sets over the places of a list."""

    def __init__(self, labels):
        first = {}
        self.parent = [first.setdefault(label, i) for i, label in enumerate(labels)]

    def find(self, i):
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


def overlap(a, b) -> float:
    """Weighted Jaccard similarity of two bags, each with sorted hashes and their counts."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    common = np.minimum(a[1], b[1][at])[b[0][at] == a[0]].sum()
    return common / (a[1].sum() + b[1].sum() - common)


def _links_in(nodes, labels, data, offsets):
    """Links between classes of similar texts, as (first text of one, first text of the other).

    Texts of one label are a class from the start; classes once linked are not compared again.
    """
    shingles, counts, bounds = shingle_bags(data, offsets)
    times = sketch(shingles, counts, bounds)
    bags = [(shingles[a:b], counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    classes, links = _Classes(labels), []
    for i in range(1, len(nodes)):
        alike = (times[:i] == times[i]).mean(1)
        near = np.flatnonzero(alike >= SKETCH_SIMILARITY)
        for j in near[np.argsort(-alike[near], kind="stable")].tolist():
            left, right = classes.find(i), classes.find(j)
            if left != right and overlap(bags[i], bags[j]) >= SIMILARITY:
                left, right = min(left, right), max(left, right)
                classes.parent[right] = left
                links.append((nodes[left], nodes[right]))
    return links


def _verified(texts: DataFrame) -> DataFrame:
    """Links (a, b) among the texts of each ``part`` (node, set, label, text); other sets are apart."""
    def compare(table):
        links = []
        table = table.combine_chunks().sort_by([("set", "ascending"), ("node", "ascending")])
        sets = table["set"].to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, sets[1:] != sets[:-1])), len(sets)) if len(sets) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            one = table.slice(a, b - a)
            _, data, offsets = next(spans.text_runs(one["text"].combine_chunks(), 1 << 62))
            links += _links_in(one["node"].to_pylist(), one["label"].to_pylist(), data, offsets)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return texts.select("part", "set", "node", "label", "text").groupBy("part").applyInArrow(compare, "a long, b long")


def _relabel(texts: DataFrame, roots: DataFrame) -> DataFrame:
    roots = roots.select("node", F.col("root").alias("new_label"))
    return texts.join(roots, "node", "left").withColumn("label", F.coalesce("new_label", "node")).drop("new_label")


def similar_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``node`` and ``root`` of every text that is linked to a different one: its class of near copies.

    Nodes are those of :func:`text_node`. Classes are the components of all links of at least
    SIMILARITY among candidates, however large a set of candidates is: a set of more than BLOCK_TEXTS
    texts is compared in blocks, then one text of each class found is compared with those of other
    blocks while many join, and last the texts outside the set's main class with all.
    """
    spark = documents.sparkSession
    nodes = documents.select(text_node(text).alias("node"), F.col(text).alias("text"))
    sketches = with_text_column(nodes, "text", "sketch", "struct<bands: array<long>, brief: binary>", _sketch_column, ["node"])
    sketches = write_table(sketches.select("node", "sketch.*").dropDuplicates(["node"]), run_dir(spark, "sketches"))
    sets = _candidate_sets(sketches)
    # Sizes matter for large sets alone, which are few; so a set of any size is joined without being moved.
    sizes = write_table(sets.groupBy("root").count().where(F.col("count") > BLOCK_TEXTS), run_dir(spark, "large_sets"))
    sets = sets.join(broadcast_bounded(sizes), "root", "left").select("node", F.col("root").alias("set"), F.coalesce("count", F.lit(1)).alias("size"))
    # A shuffle join at every size: the number of candidates follows the input.
    texts = nodes.join(sets.hint("merge"), "node").groupBy("node", "set", "size").agg(F.first("text").alias("text"))
    texts = write_table(texts.withColumn("label", F.col("node")), run_dir(spark, "candidates"))
    bins = max(1, texts.count() // BLOCK_TEXTS)
    large = texts.where(F.col("size") > BLOCK_TEXTS)

    def block(seed, count):
        return F.xxhash64("set", F.pmod(F.xxhash64("node", F.lit(seed)), F.ceil(F.col(count) * 2 / BLOCK_TEXTS)))

    small = texts.where(F.col("size") <= BLOCK_TEXTS).withColumn("part", F.pmod(F.xxhash64("set"), F.lit(bins)))
    links = write_table(_verified(small.unionByName(large.withColumn("part", block(0, "size")))), run_dir(spark, "near"))
    if large.isEmpty():
        return connected_components(links)
    heads, more, seed, left, joined = large, links, 0, 1, 1
    while 4 * joined > left:  # join classes across blocks through the first text of each, while many join
        seed += 1
        heads = heads.join(more.select(F.col("b").alias("node")), "node", "left_anti")
        counts = heads.groupBy("set").agg(F.count("node").alias("heads")).where("heads > 1")
        more = write_table(_verified(heads.join(counts, "set").withColumn("part", block(seed, "heads"))), run_dir(spark, "near"))
        links = links.union(more)
        left, joined = heads.count(), more.count()
    roots = connected_components(links)
    labelled = write_table(_relabel(large, roots), run_dir(spark, "labelled"))
    main = labelled.groupBy("set", "label").count().groupBy("set").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    apart = labelled.join(main, "set").where("label <> main")
    strays = apart.groupBy("set").agg(F.count("node").alias("strays"))
    # Each block of strays meets each block of the set, so a pair of texts meets at least once.
    stray_blocks, blocks = F.ceil(F.col("strays") * 2 / BLOCK_TEXTS), F.ceil(F.col("size") * 2 / BLOCK_TEXTS)
    row = lambda count: F.pmod(F.xxhash64("node", F.lit(-1)), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    left = apart.join(strays, "set").withColumn("i", row(stray_blocks)).withColumn("j", every(blocks))
    right = labelled.join(strays, "set").withColumn("j", row(blocks)).withColumn("i", every(stray_blocks))
    columns = ["set", "node", "label", "text", "i", "j"]
    meeting = left.select(columns).union(right.select(columns)).withColumn("part", F.xxhash64("set", "i", "j"))
    last = write_table(_verified(meeting), run_dir(spark, "near"))
    return roots if last.isEmpty() else connected_components(links.union(last))


def near_copy_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` of every row with ``class_id``, the least key in its class of equal and near-equal texts.

    Null and empty texts are one class. Repeated rows all stay. Null keys count as the greatest.
    """
    roots = similar_texts(documents, text)
    rows = documents.select(F.col(key).alias("id"), text_node(text).alias("node"))
    least = rows.groupBy("node").agg(F.min("id").alias("id"))
    classes = least.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    ids = classes.groupBy("root").agg(F.min("id").alias("class_id"))
    named = classes.join(ids, "root").select("node", "class_id")
    return rows.join(named, "node").select(F.col("id").alias(key), "class_id")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of near copies, the one with the least key, with its own columns."""
    roots = similar_texts(documents, text)
    node, row = free_name(documents, "node"), free_name(documents, "row")
    order = F.struct(F.col(key).isNull(), F.col(key))
    least = documents.select(text_node(text).alias("node"), order.alias("first")).groupBy("node").agg(F.min("first").alias("first"))
    kept = least.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("root")) \
        .agg(F.min_by("node", F.struct("first", "node")).alias(node)).select(node)
    one = documents.withColumn(node, text_node(text)).groupBy(node) \
        .agg(F.min_by(F.struct(*[F.col(c) for c in documents.columns]), order).alias(row))
    return one.join(kept, node, "left_semi").select(f"{row}.*")
