"""Codes for text columns with any number of distinct values, held as a table and joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.columns import category_text
from flowguard.operators.distributions import running_totals
from flowguard.session import broadcast_bounded, write_table


def write_vocabulary(rows: DataFrame, column: str, path: str) -> DataFrame:
    """Write the distinct values of a column (null as ``"nan"``) with their ``code`` and return the table.

    Codes run from 0 in code-point order. Values are sorted in ranges, so no task holds all of them.
    """
    values = rows.select(category_text(column).alias("value")).distinct().withColumn("one", F.lit(1).cast("long"))
    coded = running_totals(values, [], "value", ["one"])
    return write_table(coded.select("value", (F.col("upto_one") - 1).alias("code")), path)


def encode_column(rows: DataFrame, column: str, vocabulary: DataFrame, into: str) -> DataFrame:
    """All rows with the code of their value in ``into``; -1 for a value that the vocabulary lacks.

    The vocabulary is sent to every task if it is small; else both sides are shuffled by value.
    """
    known = broadcast_bounded(vocabulary.select(F.col("value").alias("__value"), F.col("code").alias("__code")))
    return rows.join(known, category_text(column) == F.col("__value"), "left") \
        .select(*rows.columns, F.coalesce("__code", F.lit(-1)).alias(into))
