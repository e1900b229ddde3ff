"""Flow sources: declared-schema scans of the train and test files, and re-delivery removal."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard import schema as S
from flowguard.session import path_exists, run_dir, write_table


def _strict_cast(column: str, dtype: T.DataType, actual: T.DataType) -> F.Column:
    """Cast that fails instead of changing a value; a no-op when types already match."""
    c = F.col(column)
    if actual == dtype:
        return c.alias(column)
    cast = c.cast(dtype)
    if isinstance(actual, T.StringType):
        # Refused under any session setting, not only in ANSI mode.
        cast = c.try_cast(dtype)
        bad = c.isNotNull() & cast.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit(f"{column}: unreadable value: "), c))).otherwise(cast).alias(column)
    if isinstance(dtype, (T.LongType, T.IntegerType)) and isinstance(
        actual, (T.DoubleType, T.FloatType, T.DecimalType)
    ):
        # ANSI casts truncate fractions; refuse values that would change.
        bad = c.isNotNull() & (cast.cast("double") != c.cast("double"))
        cast = F.when(bad, F.raise_error(F.concat(F.lit(f"{column}: not an integer: "),
                                                  c.cast("string")))).otherwise(cast)
    return cast.alias(column)


def enforce_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Select the declared columns by exact, case-sensitive name and cast them strictly.

    A missing column fails, and so does a value that cannot be read as its declared type.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[_strict_cast(f.name, f.dataType, actual[f.name]) for f in declared.fields])


# A number as text: what a cast accepts beyond this, such as "1.5f" or blanks, would change the value.
_WHOLE, _DECIMAL = r"^[+-]?\d+$", r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _files_by_header(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at these paths (files or folders), by their columns; only first lines are read here."""
    jvm, found = spark._jvm, {}
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            file = status.getPath()
            if file.getName().startswith(("_", ".")) or not status.getLen():
                continue
            codec, stream = codecs.getCodec(file), fs.open(file)
            try:
                line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")).readLine()
            finally:
                stream.close()
            header = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
            missing = [f.name for f in S.FLOW_FILE_SCHEMA.fields if f.name not in header]
            if missing or len(set(header)) < len(header):
                raise ValueError(f"{file}: " + (f"missing columns: {', '.join(missing)}" if missing else "a column name occurs twice"))
            found.setdefault(header, []).append(file.toString())
    return found


def read_flow_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of CSV flow files with their declared columns, by each file's own header.

    ``file`` is the line's file and ``unreadable`` lists the columns whose value is not exactly of the
    declared type; these are null. A line with too many or too few fields is unreadable as a whole, under
    the name ``line``. ``record`` has its fields as text. An empty field is null. Fields may hold quotes,
    written twice, and line breaks; so a file is read by one task: deliver large data in several files.
    """
    parts = []
    for header, files in _files_by_header(spark, paths).items():
        # Positions as names, so that columns that differ by case only stay apart.
        names = {name: f"_{i}" for i, name in enumerate(header)}
        schema = ", ".join(f"{c} string" for c in [*names.values(), "_bad"])
        raw = spark.read.schema(schema).options(header=True, multiLine=True, quote='"', escape='"', columnNameOfCorruptRecord="_bad").csv(files)
        text = {f.name: F.nullif(F.col(names[f.name]), F.lit("")) for f in S.FLOW_FILE_SCHEMA.fields}
        # Numbers are read in a step of their own, so that each is matched and cast once, however often it is used.
        numbers = {}
        for field in S.FLOW_FILE_SCHEMA.fields:
            if not isinstance(field.dataType, T.StringType):
                form = _DECIMAL if isinstance(field.dataType, T.DoubleType) else _WHOLE
                numbers[field.name] = F.when(F.col(names[field.name]).rlike(form), F.col(names[field.name]).try_cast(field.dataType))
        raw = raw.select("*", F.col("_metadata.file_path").alias("_file"), *[number.alias(f"_number{names[name]}") for name, number in numbers.items()])
        columns, unreadable = [], [F.when(F.col("_bad").isNotNull(), F.lit("line"))]
        for field in S.FLOW_FILE_SCHEMA.fields:
            value = text[field.name]
            if field.name in numbers:
                value = F.col(f"_number{names[field.name]}")
                if isinstance(field.dataType, T.DoubleType):
                    value = F.when(F.abs(value) < float("inf"), value)
                unreadable.append(F.when((F.col(names[field.name]) != "") & value.isNull(), F.lit(field.name)))
            columns.append(value.alias(field.name))
        record = F.coalesce("_bad", F.to_json(F.struct(*[F.col(c).alias(name) for name, c in names.items() if name in text])))
        parts.append(raw.select(*columns, F.col("_file").alias("file"), F.array_compact(F.array(*unreadable)).alias("unreadable"), record.alias("record")))
    if not parts:
        raise ValueError(f"no CSV files with a header at {', '.join(paths)}")
    return reduce(DataFrame.unionByName, parts)


def scan_flow_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read CSV files, given for each source (train or test), into one tagged table with the declared schema.

    Columns are matched by the exact names in each file's header, in any order; other columns are left
    out. An unreadable value or line fails the job.
    """
    parts = []
    for src, path in paths.items():
        lines = read_flow_lines(spark, [path])
        problem = F.concat(F.col("file"), F.lit(": unreadable value: "), F.array_join("unreadable", ", "), F.lit(" in "), F.col("record"))
        # The check is part of a column that every use of the table needs.
        tag = F.when(F.size("unreadable") > 0, F.raise_error(problem).cast("string")).otherwise(F.lit(src))
        parts.append(lines.select(*[f.name for f in S.FLOW_FILE_SCHEMA.fields], tag.alias(S.SOURCE)))
    return reduce(DataFrame.unionByName, parts)


def ingest_flow_files(spark: SparkSession, deliveries: dict[str, list[str]], table: str, quarantine: str) -> DataFrame:
    """Load CSV deliveries into the flow table at ``table`` and return it.

    ``deliveries`` maps a source (train or test) to its files or folders. Lines that cannot be read go to
    the table ``quarantine`` with their source, file, columns and fields. A flow is known by source and id:
    the first one loaded stays, so loading files again, or after a run that broke off, adds only what is
    missing. Nothing is ever rewritten.
    """
    lines = [read_flow_lines(spark, paths).withColumn(S.SOURCE, F.lit(src)) for src, paths in deliveries.items()]
    readable = F.size("unreadable") == 0
    # The fields as text are wanted in quarantine alone; for all lines they would be most of what is written.
    lines = reduce(DataFrame.unionByName, lines).withColumn("record", F.when(~readable, F.col("record")))
    lines = write_table(lines, run_dir(spark, "delivered_lines"))
    _append_new(lines.where(readable).select(*[f.name for f in S.FLOW_SCHEMA.fields]), table, list(S.KEY))
    _append_new(lines.where(~readable).select(S.SOURCE, "file", "unreadable", "record"), quarantine, [S.SOURCE, "file", "record"])
    return spark.read.schema(S.FLOW_SCHEMA).parquet(table)


def _append_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows, one for each key, whose key the table at ``path`` lacks."""
    if path_exists(rows.sparkSession, path):
        # First, so that only new rows are sorted to find repeated ones.
        rows = rows.join(rows.sparkSession.read.schema(rows.schema).parquet(path).select(*key), key, "left_anti").select(*rows.columns)
    rows.dropDuplicates(key).write.mode("append").parquet(path)


def scan_flow_table(df: DataFrame) -> DataFrame:
    """Enforce the declared 46-column schema on an already tagged flow table."""
    return enforce_schema(df, S.FLOW_SCHEMA)


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Tagged flow table at ``path`` (Parquet), with the declared schema enforced."""
    return scan_flow_table(spark.read.parquet(path))


def distinct_flows(df: DataFrame) -> DataFrame:
    """Drop re-delivered rows.

    Rows with the same (src, id) are exact copies, so a whole-row ``distinct`` keeps one per
    key. It plans as a hash aggregation on the row itself, where keeping the first row per key
    needs a sort-based aggregation (``first`` over text columns has no fixed-width buffer).
    """
    return df.distinct()


def redelivery_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and re-delivered rows per source file.

    Distinct keys are counted exactly with a keyed aggregation (no global sort): first
    collapse (src, id) with partial aggregation, then count per src.
    """
    per_key = df.groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy(S.SOURCE)
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def write_distinct_flows(df: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated flow table, partitioned by source file; a rerun replaces it."""
    out = distinct_flows(df)
    out.write.mode("overwrite").partitionBy(S.SOURCE).parquet(path)
    return df.sparkSession.read.parquet(path)
