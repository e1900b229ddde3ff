"""Flow preparation jobs over a folder holding ``flow_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.operators import prepare as P
from flowguard.plans.common import Tables, materialized
from flowguard.session import output_dir
from flowguard.sources.flows import redelivery_counts, write_distinct_flows


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The combined train and test flow table with the declared 46-column schema."""
    return Tables(spark, folder).raw_flows


def prepare_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared feature vectors with splits; also writes vocabulary and statistics."""
    ordinal_fit(spark, folder)
    scaler_fit(spark, folder)
    return Tables(spark, folder).prepared.prepared


def flow_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered rows per source file; writes the deduplicated flow table."""
    t = Tables(spark, folder)
    write_distinct_flows(t.raw_flows, output_dir(spark, "distinct_flows"))
    return redelivery_counts(t.raw_flows)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_profile(Tables(spark, folder).flows)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Null text columns filled with their own name; a null numeric feature fails the job."""
    t = Tables(spark, folder)
    P.check_finite(t.flows, [f for f in S.FEATURES if f not in S.CATEGORICAL])
    return P.fill_missing(t.flows).select(*S.KEY, *S.CATEGORICAL, S.STRATUM)


def ordinal_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of the categorical columns and the stratum; written to the shared folder."""
    t = Tables(spark, folder)
    return materialized(spark, "vocabulary", t.flow_stamp, lambda: t.fitted.vocabulary.to_frame(spark).coalesce(1))


def ordinal_apply(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cols = (*S.CATEGORICAL, S.STRATUM)
    return t.flows.select(*S.KEY, *t.fitted.vocabulary.lookups(cols))


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and scale per feature; written to the shared folder."""
    t = Tables(spark, folder)
    return materialized(spark, "statistics", t.flow_stamp, lambda: t.fitted.statistics.to_frame(spark).coalesce(1))


def scaler_apply(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    f = t.fitted
    encoded = t.flows.select(*S.KEY, *f.vocabulary.lookups(S.CATEGORICAL),
                             *[F.col(c) for c in S.FEATURES if c not in S.CATEGORICAL])
    return encoded.select(*S.KEY, f.statistics.standardized(P.feature_inputs()).alias("features"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).prepared.prepared.where(F.col("split") != "test") \
        .select(*S.KEY, S.STRATUM, "split")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.select_features(Tables(spark, folder).prepared.prepared)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature catalog; writes the checked feature vectors with integer labels."""
    t = Tables(spark, folder)
    P.assemble_features(t.prepared.prepared).write.mode("overwrite").partitionBy("split") \
        .parquet(output_dir(spark, "feature_vectors"))
    return P.feature_catalog(spark)


def split_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.split_distribution(t.prepared.prepared.where(F.col("split") != "test"),
                                t.flows.where(F.col(S.SOURCE) == S.TEST_SRC))


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.split_summary(Tables(spark, folder).prepared.prepared)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_weights(Tables(spark, folder).split("train"))


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    return P.unseen_categories(Tables(spark, folder).flows)


def stratum_variants(spark: SparkSession, folder: str) -> DataFrame:
    return P.stratum_variants(Tables(spark, folder).flows)


def head_sample(spark: SparkSession, folder: str) -> DataFrame:
    return P.head_sample(Tables(spark, folder).split("train")).select(*S.KEY)


def epoch_batches(spark: SparkSession, folder: str) -> DataFrame:
    return P.epoch_batches(Tables(spark, folder).split("train"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
# ---------------------------------------------------------------------------------------

CSV_SCAN_SQL = "SELECT * FROM flow_records"

FLOW_REDELIVERIES_SQL = """
SELECT src, count(*) AS rows, count(DISTINCT id) AS distinct_rows, count(*) - count(DISTINCT id) AS repeated_rows
FROM flow_records GROUP BY src
"""

FILL_MISSING_SQL = """
SELECT DISTINCT src, id, coalesce(proto, 'proto') AS proto, coalesce(service, 'service') AS service,
  coalesce(state, 'state') AS state, coalesce(attack_cat, 'attack_cat') AS attack_cat
FROM flow_records
"""

_VOCAB = """
WITH d AS (SELECT DISTINCT * FROM flow_records),
v AS (
  SELECT 'proto' AS feature, coalesce(proto, 'nan') AS value FROM d WHERE src = 'train'
  UNION SELECT 'service', coalesce(service, 'nan') FROM d WHERE src = 'train'
  UNION SELECT 'state', coalesce(state, 'nan') FROM d WHERE src = 'train'
  UNION SELECT 'attack_cat', coalesce(attack_cat, 'nan') FROM d WHERE src = 'train'),
vocab AS (SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INTEGER AS code FROM v)
"""

ORDINAL_FIT_SQL = _VOCAB + "SELECT feature, value, code FROM vocab"

ORDINAL_APPLY_SQL = _VOCAB + """
SELECT d.src, d.id,
  coalesce((SELECT code FROM vocab WHERE feature = 'proto' AND value = coalesce(d.proto, 'nan')), -1) AS proto_code,
  coalesce((SELECT code FROM vocab WHERE feature = 'service' AND value = coalesce(d.service, 'nan')), -1) AS service_code,
  coalesce((SELECT code FROM vocab WHERE feature = 'state' AND value = coalesce(d.state, 'nan')), -1) AS state_code,
  coalesce((SELECT code FROM vocab WHERE feature = 'attack_cat' AND value = coalesce(d.attack_cat, 'nan')), -1) AS attack_cat_code
FROM d
"""

UNSEEN_CATEGORIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM flow_records),
v AS (
  SELECT src, 'proto' AS feature, coalesce(proto, 'nan') AS value FROM d
  UNION ALL SELECT src, 'service', coalesce(service, 'nan') FROM d
  UNION ALL SELECT src, 'state', coalesce(state, 'nan') FROM d)
SELECT feature, value, count(*) FILTER (WHERE src = 'test') AS test_rows FROM v
GROUP BY feature, value
HAVING count(*) FILTER (WHERE src = 'test') > 0 AND count(*) FILTER (WHERE src = 'train') = 0
"""

STRATUM_VARIANTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flow_records WHERE attack_cat IS NOT NULL),
s AS (SELECT lower(regexp_replace(attack_cat, '^[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{1680}\\x{0085}]+|[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{1680}\\x{0085}]+$', '', 'g')) AS canonical,
   attack_cat AS spelling, count(*) AS rows FROM d GROUP BY 1, 2)
SELECT canonical, spelling, rows FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) >= 2)
"""


def _scaler_fit_sql() -> str:
    """Mean and population sd (1 for a constant) of every encoded feature on distinct train rows."""
    enc = []
    for f in S.FEATURES:
        if f in S.CATEGORICAL:
            enc.append(f"(SELECT code FROM vocab WHERE feature = '{f}' AND value = coalesce(d.{f}, 'nan'))::DOUBLE AS {f}")
        else:
            enc.append(f"d.{f}::DOUBLE AS {f}")
    parts = [f"SELECT '{f}' AS feature, {i} AS pos, avg({f}) AS mean, "
             f"CASE WHEN min({f}) = max({f}) THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM e"
             for i, f in enumerate(S.FEATURES)]
    return (_VOCAB + ", e AS (SELECT " + ", ".join(enc) + " FROM d WHERE src = 'train')\n"
            + "\nUNION ALL ".join(parts))


SCALER_FIT_SQL = _scaler_fit_sql()


def _null_profile_sql() -> str:
    """Null (or NaN) counts per file and column over distinct rows, columns with none left out."""
    parts = []
    for f in S.FLOW_FILE_SCHEMA.fields:
        cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.typeName() in ("double", "float") else "")
        parts.append(f"SELECT src, '{f.name}' AS \"column\", count(*) FILTER (WHERE {cond}) AS null_count, "
                     f"count(*) AS rows FROM d GROUP BY src")
    return ("WITH d AS (SELECT DISTINCT * FROM flow_records), p AS (\n"
            + "\nUNION ALL ".join(parts) + ")\nSELECT src, \"column\", null_count, rows FROM p WHERE null_count > 0")


NULL_PROFILE_SQL = _null_profile_sql()

# Train and validation counts per stratum follow from the exact quotas: V = ceil(0.3 N) rows go
# to validation; train rows are shared by largest remainder, ties to the smaller name.
SPLIT_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM flow_records),
tr AS (SELECT coalesce(attack_cat, 'nan') AS s, count(*) AS n FROM d WHERE src = 'train' GROUP BY 1),
tot AS (SELECT sum(n) AS big_n, (3 * sum(n) + 9) // 10 AS big_v FROM tr),
q AS (SELECT s, n, (n * (big_n - big_v)) // big_n AS base, (n * (big_n - big_v)) % big_n AS rem FROM tr, tot),
ex AS (SELECT (SELECT big_n - big_v FROM tot) - sum(base) AS extra FROM q),
r AS (SELECT s, n, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, s) <= (SELECT extra FROM ex)
  THEN 1 ELSE 0 END AS train FROM q),
te AS (SELECT coalesce(attack_cat, 'nan') AS s, count(*) AS n FROM d WHERE src = 'test' GROUP BY 1)
SELECT coalesce(r.s, te.s) AS attack_cat, coalesce(r.train, 0) AS train, coalesce(r.n - r.train, 0) AS val,
  coalesce(te.n, 0) AS test
FROM r FULL JOIN te ON r.s = te.s
"""
