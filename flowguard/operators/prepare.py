"""Flow preparation: profiling, filling, ordinal encoding, scaling, exact stratified splits.

The flow table is the largest input, so every fitted object here (vocabulary, scaling
statistics, split quotas) is computed by a partial aggregation and is bounded by the schema,
not by the row count. Applying them is a projection: the vocabulary and statistics become
literal lookups in one ``select``, which keeps the scan column-pruned and inside code
generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard import schema as S
from flowguard.functions.columns import category_text
from flowguard.operators.ordering import bucket_bits, global_rank, seeded_hash
from flowguard.session import collect_bounded

# Leading bits of the key hashes that are counted, at least, to find where a split cuts a stratum.
MIN_SPLIT_BITS = 8


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    return (c.isNull() | F.isnan(c)) if _is_float(dtype) else c.isNull()


def train_rows(flows: DataFrame) -> DataFrame:
    return flows.where(F.col(S.SOURCE) == S.TRAIN_SRC)


# ---------------------------------------------------------------------------------------
# Profiling and filling
# ---------------------------------------------------------------------------------------

def null_profile(flows: DataFrame, group: str = S.SOURCE) -> DataFrame:
    """Columns holding nulls (NaN counts as null) per source file, with counts.

    One grouped aggregation over all columns; the wide result is unpivoted and filtered.
    """
    cols = [c for c in flows.columns if c != group]
    aggs = [F.count_if(_missing(flows, c)).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = flows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return (wide.select(F.col(group), F.col("rows"), pairs.alias("p"))
            .select(group, "p.column", F.col("p.null_count").cast("long").alias("null_count"),
                    F.col("rows").cast("long").alias("rows"))
            .where(F.col("null_count") > 0))


def fill_missing(flows: DataFrame, text_columns=(*S.CATEGORICAL, S.STRATUM),
                 numeric_fill: float | None = None) -> DataFrame:
    """Replace null text values by the column's name in lower case.

    A null numeric feature fails the job unless ``numeric_fill`` is given.
    """
    out = []
    for f in flows.schema.fields:
        if f.name in text_columns:
            out.append(F.coalesce(F.col(f.name), F.lit(f.name.lower())).alias(f.name))
        elif f.name in S.FEATURES and isinstance(f.dataType, T.NumericType):
            miss = _missing(flows, f.name)
            if numeric_fill is None:
                out.append(F.when(miss, F.raise_error(F.lit(f"null numeric feature {f.name}")))
                           .otherwise(F.col(f.name)).alias(f.name))
            else:
                out.append(F.when(miss, F.lit(numeric_fill).cast(f.dataType))
                           .otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return flows.select(*out)


# ---------------------------------------------------------------------------------------
# Ordinal encoding
# ---------------------------------------------------------------------------------------

def fit_vocabulary(train: DataFrame, columns=(*S.CATEGORICAL, S.STRATUM)) -> DataFrame:
    """Distinct text values of each column on training rows, numbered from 0 in code-point order.

    Returns (feature, value, code, rows); ``rows`` counts the training rows holding the value.
    One scan: each row emits one (feature, value) pair per column, partially aggregated.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), category_text(c).alias("value")) for c in columns]))
    counted = (train.select(pairs.alias("p")).select("p.feature", "p.value")
               .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("feature").orderBy("value")
    return counted.withColumn("code", (F.row_number().over(w) - 1).cast("int")) \
        .select("feature", "value", "code", F.col("rows").cast("long"))


@dataclass
class Vocabulary:
    """A fitted vocabulary held on the driver; bounded by the number of category values."""

    codes: dict[str, dict[str, int]]
    counts: dict[str, dict[str, int]]

    @classmethod
    def collect(cls, vocab: DataFrame) -> "Vocabulary":
        return cls.from_rows(collect_bounded(vocab, what="vocabulary"))

    @classmethod
    def from_rows(cls, rows) -> "Vocabulary":
        codes: dict[str, dict[str, int]] = {}
        counts: dict[str, dict[str, int]] = {}
        for r in rows:
            codes.setdefault(r["feature"], {})[r["value"]] = r["code"]
            counts.setdefault(r["feature"], {})[r["value"]] = r["rows"] if "rows" in r else 0
        return cls(codes, counts)

    def to_frame(self, spark) -> DataFrame:
        rows = [(f, v, c) for f, m in self.codes.items() for v, c in m.items()]
        return spark.createDataFrame(rows, "feature string, value string, code int")

    def lookups(self, columns, suffix: str = "_code") -> list[Column]:
        return [self.lookup(c).alias(c + suffix) for c in columns]

    def lookup(self, column: str, vocab_df: DataFrame | None = None) -> Column:
        """Code of a column's text value, -1 when training never saw it."""
        mapping = self.codes.get(column, {})
        text = category_text(column)
        if not mapping:
            return F.lit(-1)
        flat = []
        for k, v in mapping.items():
            flat += [F.lit(k), F.lit(v)]
        return F.coalesce(F.try_element_at(F.create_map(*flat), text), F.lit(-1)).cast("int")


def unseen_categories(flows: DataFrame, columns=S.CATEGORICAL) -> DataFrame:
    """Test values of categorical columns that training never saw (they encode to -1)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), category_text(c).alias("value")) for c in columns]))
    per_src = (flows.select(F.col(S.SOURCE), pairs.alias("p"))
               .groupBy("p.feature", "p.value")
               .agg(F.count_if(F.col(S.SOURCE) == S.TEST_SRC).alias("test_rows"),
                    F.count_if(F.col(S.SOURCE) == S.TRAIN_SRC).alias("train_rows")))
    return (per_src.where((F.col("test_rows") > 0) & (F.col("train_rows") == 0))
            .select(F.col("feature"), F.col("value"), F.col("test_rows").cast("long")))


def canonical_text(column: str) -> Column:
    """A text column in lower case, without white space around it."""
    return F.lower(F.regexp_replace(F.col(column), r"^[\s\p{Z}\x{0085}]+|[\s\p{Z}\x{0085}]+$", ""))


def stratum_variants(flows: DataFrame, column: str = S.STRATUM) -> DataFrame:
    """Spellings of a text column that differ only by case or surrounding white space."""
    spellings = (flows.where(F.col(column).isNotNull())
                 .groupBy(canonical_text(column).alias("canonical"), F.col(column).alias("spelling"))
                 .agg(F.count(F.lit(1)).cast("long").alias("rows")))
    w = Window.partitionBy("canonical")
    return (spellings.withColumn("__n", F.count(F.lit(1)).over(w))
            .where(F.col("__n") >= 2).drop("__n"))


# ---------------------------------------------------------------------------------------
# Scaling
# ---------------------------------------------------------------------------------------

@dataclass
class ScalingStats:
    """Mean and scale per feature, in feature order; bounded by the feature count."""

    features: list[str]
    mean: list[float]
    scale: list[float]

    def to_frame(self, spark) -> DataFrame:
        rows = [(f, i, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.mean, self.scale))]
        return spark.createDataFrame(rows, "feature string, pos int, mean double, scale double")

    @classmethod
    def from_frame(cls, stats: DataFrame) -> "ScalingStats":
        rows = sorted(collect_bounded(stats, what="scaling statistics"), key=lambda r: r["pos"])
        return cls([r["feature"] for r in rows], [r["mean"] for r in rows], [r["scale"] for r in rows])

    def standardized(self, inputs: dict[str, Column]) -> Column:
        """features array: (x - mean) / scale per feature, in order."""
        return F.array(*[((inputs[f].cast("double") - F.lit(m)) / F.lit(s))
                         for f, m, s in zip(self.features, self.mean, self.scale)])


def fit_scaler(rows: DataFrame, inputs: dict[str, Column], features=S.FEATURES,
               fit_on: Column | None = None) -> ScalingStats:
    """Mean and population standard deviation of each feature, in one aggregation.

    Only rows for which ``fit_on`` holds are fitted; a null or non-finite value in any row fails.
    A feature whose values are all equal gets scale 1.
    """
    aggs = []
    for i, f in enumerate(features):
        x = inputs[f].cast("double")
        fitted = x if fit_on is None else F.when(fit_on, x)
        aggs += [F.avg(fitted).alias(f"m{i}"), F.stddev_pop(fitted).alias(f"s{i}"),
                 F.min(fitted).alias(f"lo{i}"), F.max(fitted).alias(f"hi{i}"),
                 F.count_if(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))).alias(f"b{i}")]
    r = rows.agg(*aggs).first()
    bad = [f for i, f in enumerate(features) if r[f"b{i}"]]
    if bad:
        raise ValueError(f"null or non-finite values in features: {', '.join(bad)}")
    if features and r["m0"] is None:
        raise ValueError("no training rows to fit the scaler on")
    n = range(len(features))
    return ScalingStats(list(features), [float(r[f"m{i}"]) for i in n],
                        [1.0 if r[f"lo{i}"] == r[f"hi{i}"] else float(r[f"s{i}"]) for i in n])


def check_finite(df: DataFrame, columns: list[str]) -> None:
    """Fail when any numeric column holds a null, NaN or infinite value."""
    aggs = [F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
                       | (F.abs(F.col(c).cast("double")) == float("inf"))).alias(c) for c in columns]
    r = df.agg(*aggs).first()
    bad = [c for c in columns if r[c]]
    if bad:
        raise ValueError(f"null or non-finite values in features: {', '.join(bad)}")


def feature_inputs(columns=S.FEATURES, categorical=S.CATEGORICAL, suffix="_code") -> dict[str, Column]:
    """Model inputs by feature name: codes for categorical features, raw values otherwise."""
    return {f: F.col(f + suffix) if f in categorical else F.col(f) for f in columns}


# ---------------------------------------------------------------------------------------
# Stratified split with exact quotas
# ---------------------------------------------------------------------------------------

def split_quotas(strata: dict[str, int], val_share: float = S.VAL_SHARE) -> dict[str, int]:
    """Train rows per stratum: val gets ceil(share * N); train is shared by largest remainder.

    Remainder ties go to the smaller stratum name in code-point order. A one-row stratum fails.
    """
    small = sorted(k for k, n in strata.items() if n < 2)
    if small:
        raise ValueError(f"strata with a single row cannot be split: {small}")
    total = sum(strata.values())
    n_val = math.ceil(round(val_share * total, 9))
    n_train = total - n_val
    base = {k: (n * n_train) // total for k, n in strata.items()}
    rem = {k: (n * n_train) % total for k, n in strata.items()}
    extra = n_train - sum(base.values())
    order = sorted(strata, key=lambda k: (-rem[k], k))
    for k in order[:extra]:
        base[k] += 1
    return base


@dataclass
class SplitCutoffs:
    """The last training row of each stratum in the order of a seeded hash of the keys.

    Rows are labelled by comparing them with it, so a split never moves them. Bounded by the strata.
    """

    last: list[tuple]  # stratum, hash, *key
    schema: T.StructType
    seed: int
    key: tuple[str, ...]

    @classmethod
    def fit(cls, train: DataFrame, quotas: dict[str, int], stratum: str, seed: int, key: tuple[str, ...]) -> "SplitCutoffs":
        """Count the hashes of each stratum by their leading bits, then rank only the keys in the
        bucket where its quota is reached. ``train`` must hold each key once."""
        bits = max(MIN_SPLIT_BITS, bucket_bits(max(quotas.values(), default=0)))
        keys = train.select(category_text(stratum).alias("__stratum"), seeded_hash(seed, *key).alias("__h"), *key)
        bucketed = keys.withColumn("__bucket", F.shiftright("__h", 64 - bits))
        wanted = train.sparkSession.createDataFrame(list(quotas.items()), "__stratum string, __quota long")
        ordered = Window.partitionBy("__stratum").orderBy("__bucket")
        reached = (bucketed.groupBy("__stratum", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
                   .withColumn("__before", F.sum("__n").over(ordered) - F.col("__n"))
                   .join(F.broadcast(wanted), "__stratum")
                   .where((F.col("__before") < F.col("__quota")) & (F.col("__quota") <= F.col("__before") + F.col("__n")))
                   .select("__stratum", "__bucket", (F.col("__quota") - F.col("__before")).alias("__place")))
        place = F.row_number().over(Window.partitionBy("__stratum").orderBy("__h", *key))
        # One row for each stratum, and no more strata than quotas.
        last = (bucketed.join(F.broadcast(reached), ["__stratum", "__bucket"]).withColumn("__row", place)
                .where(F.col("__row") == F.col("__place")).select(*keys.columns))
        return cls([tuple(r) for r in collect_bounded(last, what="strata")], keys.schema, seed, key)

    def label(self, rows: DataFrame, stratum: str) -> DataFrame:
        """Add ``split``: train up to the stratum's last training row, val after it."""
        names = ["__last_stratum", "__h", *self.key]
        last = rows.sparkSession.createDataFrame(self.last, self.schema).toDF(*names) \
            .select("__last_stratum", F.struct(*names[1:]).alias("__last"))
        own = F.struct(seeded_hash(self.seed, *self.key).alias("__h"), *self.key)
        return (rows.join(F.broadcast(last), category_text(stratum) == F.col("__last_stratum"), "left")
                .withColumn("split", F.when(own <= F.col("__last"), F.lit("train")).otherwise(F.lit("val")))
                .drop("__last_stratum", "__last"))


def stratified_split(train: DataFrame, stratum: str = S.STRATUM, seed: int = S.SPLIT_SEED,
                     val_share: float = S.VAL_SHARE, key=S.KEY) -> DataFrame:
    """Label each training row ``train`` or ``val`` with exact per-stratum quotas.

    Within a stratum, rows are taken in the order of a seeded hash of their key, which must be unique.
    """
    counts = {r[0]: r[1] for r in collect_bounded(
        train.groupBy(category_text(stratum).alias("stratum")).count(), what="strata")}
    return SplitCutoffs.fit(train, split_quotas(counts, val_share), stratum, seed, tuple(key)).label(train, stratum)


# ---------------------------------------------------------------------------------------
# Whole preparation
# ---------------------------------------------------------------------------------------

@dataclass
class Prepared:
    prepared: DataFrame   # src, id, split, label, attack_cat, features
    vocabulary: DataFrame  # feature, value, code
    statistics: DataFrame  # feature, pos, mean, scale


@dataclass
class FittedPreparation:
    """Everything preparation learns from the data; bounded by the schema, held on the driver."""

    vocabulary: Vocabulary
    statistics: ScalingStats
    cutoffs: SplitCutoffs


def fit_preparation(flows: DataFrame, seed: int = S.SPLIT_SEED) -> FittedPreparation:
    """Fit vocabulary, scaling statistics and the split on distinct flows.

    The counts of the vocabulary are also the sizes of the strata. Statistics are those of training
    rows; null and non-finite values fail in all rows.
    """
    vocab, stats = fit_features(flows)
    quotas = split_quotas(vocab.counts.get(S.STRATUM, {}))
    return FittedPreparation(vocab, stats, SplitCutoffs.fit(train_rows(flows), quotas, S.STRATUM, seed, S.KEY))


def fit_features(flows: DataFrame) -> tuple[Vocabulary, ScalingStats]:
    """Vocabulary and scaling statistics of the training rows among distinct flows."""
    vocab = Vocabulary.collect(fit_vocabulary(train_rows(flows)))
    encoded = flows.select(S.SOURCE, *vocab.lookups(S.CATEGORICAL), *[F.col(f) for f in S.FEATURES if f not in S.CATEGORICAL])
    return vocab, fit_scaler(encoded, feature_inputs(), fit_on=F.col(S.SOURCE) == S.TRAIN_SRC)


def standardized_flows(flows: DataFrame, vocabulary: Vocabulary, statistics: ScalingStats) -> DataFrame:
    """Flows with their encoded and scaled features (src, id, label, attack_cat, features)."""
    encoded = flows.select(*S.KEY, S.LABEL, S.STRATUM,
                           *vocabulary.lookups(S.CATEGORICAL),
                           *[F.col(f) for f in S.FEATURES if f not in S.CATEGORICAL])
    return encoded.select(*S.KEY, S.LABEL, S.STRATUM, statistics.standardized(feature_inputs()).alias("features"))


def apply_preparation(flows: DataFrame, fitted: FittedPreparation) -> DataFrame:
    """Prepared rows (src, id, split, label, attack_cat, features): a projection of the flows."""
    standardized = standardized_flows(flows, fitted.vocabulary, fitted.statistics)
    split = F.when(F.col(S.SOURCE) == S.TRAIN_SRC, F.col("split")).otherwise(F.lit("test"))
    return fitted.cutoffs.label(standardized, S.STRATUM).select(
        *S.KEY, split.alias("split"), S.LABEL, S.STRATUM, "features")


_FIT_CACHE: dict = {}


def fitted_for(flows: DataFrame, stamp: tuple | None, seed: int = S.SPLIT_SEED) -> FittedPreparation:
    """Fit once per input version: ``stamp`` identifies the input files (path, size, mtime)."""
    if stamp is None:
        return fit_preparation(flows, seed)
    key = (stamp, seed)
    if key not in _FIT_CACHE:
        _FIT_CACHE[key] = fit_preparation(flows, seed)
    return _FIT_CACHE[key]


def prepare_flows(flows: DataFrame, seed: int = S.SPLIT_SEED, stamp: tuple | None = None) -> Prepared:
    """Encode, check, scale and split distinct flows.

    ``flows`` must already be free of re-delivered rows. Codes and statistics are fitted on
    all ``src = train`` rows (validation rows included); test rows are labelled ``test``.
    """
    spark = flows.sparkSession
    fitted = fitted_for(flows, stamp, seed)
    return Prepared(apply_preparation(flows, fitted), fitted.vocabulary.to_frame(spark),
                    fitted.statistics.to_frame(spark))


def select_features(prepared: DataFrame, features=S.FEATURES) -> DataFrame:
    """Label and the prepared features as separate double columns; drops the stratum."""
    return prepared.select(*S.KEY, "split", S.LABEL,
                           *[F.col("features")[i].alias(f) for i, f in enumerate(features)])


def feature_catalog(spark, features=S.FEATURES, categorical=S.CATEGORICAL) -> DataFrame:
    """Order of features in the vectors and the perturbation mask (0 for categorical)."""
    rows = [(i, f, 0.0 if f in categorical else 1.0) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "pos int, feature string, mask double")


def assemble_features(prepared: DataFrame) -> DataFrame:
    """Feature vectors with integer labels; fails on a non-finite element."""
    bad = F.exists("features", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return prepared.select(
        *S.KEY, "split", F.col(S.LABEL).cast("int").alias(S.LABEL),
        F.when(bad, F.raise_error(F.lit("non-finite feature value"))).otherwise(F.col("features"))
        .alias("features"))


def split_distribution(train_split: DataFrame, test_rows: DataFrame, stratum: str = S.STRATUM) -> DataFrame:
    """Rows per stratum in train, val and test side by side, gaps as 0."""
    both = train_split.select(category_text(stratum).alias(stratum), "split").unionByName(
        test_rows.select(category_text(stratum).alias(stratum), F.lit("test").alias("split")))
    return (both.groupBy(stratum).pivot("split", ["train", "val", "test"]).count()
            .select(stratum, *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s)
                               for s in ("train", "val", "test")]))


def split_summary(prepared: DataFrame, n_features: int = len(S.FEATURES)) -> DataFrame:
    """Rows, feature count and share of label 1 per split."""
    return prepared.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.avg(F.col(S.LABEL).cast("double")).alias("label_share"))


def class_weights(train_split: DataFrame, n_classes: int = 2) -> DataFrame:
    """n / (C * count) per label present in the train split."""
    counts = train_split.groupBy(S.LABEL).agg(F.count(F.lit(1)).cast("long").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("weight", total.cast("double") / (F.lit(n_classes) * F.col("count"))) \
        .select(F.col(S.LABEL).cast("int").alias(S.LABEL), "count", "weight")


def head_sample(train_split: DataFrame, k: int = S.PROBE_SIZE, seed: int = S.SPLIT_SEED) -> DataFrame:
    """The first k rows of the train split in a seeded shuffled order (a top-k, not a sort)."""
    return (train_split.withColumn("__h", seeded_hash(seed, F.lit("probe"), *S.KEY))
            .orderBy("__h", *S.KEY).limit(k).drop("__h"))


def epoch_batches(train_split: DataFrame, epochs: int = 10, batch_size: int = 512,
                  seed: int = S.SPLIT_SEED) -> DataFrame:
    """Batch number of every train row in a fresh seeded order for each epoch."""
    rows = train_split.select(*S.KEY, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = rows.withColumn("__h", seeded_hash(seed, F.lit("epoch"), F.col("epoch"), *S.KEY))
    ranked = global_rank(keyed, ["epoch"], "__h", list(S.KEY))
    return ranked.select(*S.KEY, "epoch",
                         F.floor((F.col("rank") - 1) / F.lit(batch_size)).cast("int").alias("batch"))
