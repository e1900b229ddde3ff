"""Test flows that also occur in training, and a test set without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.session import write_table


def leaking_flows(train: DataFrame, test: DataFrame, features=S.FEATURES) -> DataFrame:
    """``id``, ``label``, ``train_flows`` and ``conflicting`` of each test flow whose features equal a training flow's.

    Values are compared as they are, null equal to null alone. ``train_flows`` counts the equal training
    flows, ``conflicting`` those with another label. Fingerprints that occur on both sides pick the rows to
    compare in full, so only those are shuffled with their features; equal training flows are counted
    together first, so a common one joins once.
    """
    # The hash skips nulls, so their places are part of it.
    nulls = F.concat(*[F.when(F.col(f).isNull(), "1").otherwise("0") for f in features])
    marked = [rows.withColumn("__print", F.xxhash64(nulls, *features)) for rows in (train, test)]
    shared = marked[0].select("__print").intersect(marked[1].select("__print"))
    known, asked = (rows.join(shared, "__print", "left_semi") for rows in marked)
    # As one column: nulls inside rows equal each other.
    whole = F.struct(*features).alias("__row")
    counts = known.groupBy("__print", whole) \
        .agg(F.count(F.lit(1)).alias("train_flows"), F.count_if(F.col(S.LABEL) == 1).alias("__ones"))
    conflicting = F.when(F.col(S.LABEL) == 1, F.col("train_flows") - F.col("__ones")).otherwise(F.col("__ones"))
    return asked.select("id", S.LABEL, "__print", whole).join(counts, ["__print", "__row"]).select("id", S.LABEL, "train_flows", conflicting.alias("conflicting"))


def write_clean_test(test: DataFrame, leaks: DataFrame, path: str) -> DataFrame:
    """Write the test flows that do not leak; ``id`` must be unique among them."""
    return write_table(test.join(leaks.select("id"), "id", "left_anti").select(*test.columns), path)
