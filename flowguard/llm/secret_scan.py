"""Secret scans over every version of every file, with a ledger of what was scanned before.

A text is known by the hash of its content, its blob. The ledger says for each blob which rules were
applied, in which version, and what they found. A scan looks only at pairs of blob and rule version
that the ledger lacks, adds them, and joins the findings back to every path that holds the blob. So
copies are scanned once, and a changed rule scans old texts again for that rule alone. All of it is
DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.mapping import free_name
from flowguard.session import run_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that old texts are scanned again."""

    kind: str
    pattern: str
    hint: str  # a plain pattern without which a text cannot match
    min_value: int = 0  # least length of group ``value``
    value: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGN, r"(?i)(?:passw|secret|token|api_?key)", min_value=8, value=2),
    # Runs are taken whole, so asking for their length in the pattern finds the same ones.
    Rule("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
)
RULES = (
    *BASE_RULES,
    # Headers of encrypted keys have single hyphens; five begin another line of BEGIN or END.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----", "PRIVATE KEY-----", version=2),
    Rule("hosting_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "gh[pousr]_"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox[abprs]-"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "eyJ"),
)
SPANS = "array<struct<start: int, kind_order: int, kind: string, end: int>>"


def _spans(text: str, rule: Rule, order: int) -> Column:
    """Matches of a rule as (start, kind_order, kind, end) in code points.

    Splitting by the pattern gives the gaps between the matches; their lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(done, pair):
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        value = F.regexp_extract(pair["match"], rule.pattern, rule.value)
        enough = F.length(value) >= rule.min_value if rule.min_value else F.lit(True)
        found = F.when(enough, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.transform(matches, lambda match, i: F.struct(match.alias("match"), F.get(gaps, i).alias("gap")))
    return F.when(F.col(text).rlike(rule.hint), F.aggregate(pairs, start, add, lambda done: done["found"])) \
        .otherwise(F.array().cast(SPANS))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """What is known of each blob; None if the ledger has not been started."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(f"blob string, rules array<string>, found {SPANS}").parquet(ledger)


def blob_of(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_new_blobs(versions: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks of these texts, add it there, and return the ledger's findings.

    Each blob that a rule found something in has one row: ``blob`` and ``found``, its spans by start
    and then by the order of ``rules``. Only current rule versions count. A run that breaks off
    leaves complete rows behind at most, which the next run need not scan again.
    """
    names = F.array(*[F.lit(r.name) for r in rules])
    blobs = versions.select(blob_of(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("content")) \
        .groupBy("blob").agg(F.first("content").alias("content"))
    known = _read_ledger(versions.sparkSession, ledger)
    if known is None:
        due = blobs.withColumn("due", names)
    else:
        seen = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        due = blobs.join(seen, "blob", "left").select(
            "blob", "content", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("due"))
    nothing = F.array().cast(SPANS)
    found = [F.when(F.array_contains("due", r.name), _spans("content", r, i)).otherwise(nothing) for i, r in enumerate(rules)]
    scanned = due.where(F.size("due") > 0).select("blob", F.col("due").alias("rules"), F.concat(*found).alias("found"))
    scanned.write.mode("append").parquet(ledger)
    current = _read_ledger(versions.sparkSession, ledger).where(F.size("found") > 0)
    # Spans of a replaced rule version stay in the ledger but no longer count.
    order = {r.kind: r.name for r in rules}
    valid = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    live = F.filter("found", lambda s: F.coalesce(F.array_contains(F.col("rules"), valid[s["kind"]]), F.lit(False)))
    return current.select("blob", live.alias("found")).groupBy("blob") \
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found")).where(F.size("found") > 0)


def scan_secrets(versions: DataFrame, ledger: str, text: str = "text", into: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row with the secrets of its text in ``into``: an array of (start, kind_order, kind, end).

    Positions count code points; ends are exclusive. A null or empty text has an empty array, and
    repeated rows all stay. ``ledger`` is a folder that later scans may share. An existing column of that
    name is replaced.
    """
    versions = versions.drop(into)
    found = scan_new_blobs(versions, ledger, text, rules)
    blob = free_name(versions, "blob")
    findings = found.select(F.col("blob").alias(blob), F.col("found").alias(into))
    joined = versions.withColumn(blob, blob_of(text)).join(findings, blob, "left")
    return joined.select(*versions.columns, F.coalesce(into, F.array().cast(SPANS)).alias(into))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document, scanned against a new ledger."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scanned = scan_secrets(documents, run_dir(spark, "secret_ledger"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind_order"] < len(BASE_RULES))
    return scanned.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def mask_secrets(documents: DataFrame, ledger: str, text: str = "text", length: str | None = None) -> DataFrame:
    """The documents with every secret in their texts replaced by its kind in angle brackets.

    Overlapping secrets are replaced together, under the kind of the first. Texts without secrets,
    null ones included, are returned unchanged. ``length`` names a column to hold the new length.
    """
    into = free_name(documents, "secrets")
    scanned = scan_secrets(documents, ledger, text, into)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def mask(done, span):
        before = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit("<"), span["kind"], F.lit(">"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    masked = F.aggregate(into, start, mask, lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    changed = F.size(into) > 0
    result = scanned.withColumn(text, F.when(changed, masked).otherwise(F.col(text)))
    if length:
        result = result.withColumn(length, F.when(changed, F.length(text).cast("long")).otherwise(F.col(length)))
    return result.select(*documents.columns)
