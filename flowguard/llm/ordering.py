"""Numbering all rows in a total order, without one task for all of them or for one key.

Rows are range-partitioned by the order and written as a table in which every row has its partition
and its place there. Partition sizes, one number for each partition, then give each its first number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.mapping import free_name
from flowguard.session import run_dir, write_table

_PLACE_BITS = 33  # monotonically_increasing_id keeps the partition above these


def number_rows(rows: DataFrame, order: list, into: str) -> DataFrame:
    """The rows, written to the shared folder, with their 0-based number by ``order`` in ``into``.

    ``order`` holds column names or expressions. Rows equal in all of them may stand in any order,
    which is fixed once written; however many there are, they are spread over partitions.
    """
    spark, columns = rows.sparkSession, rows.columns
    tie, place = free_name(rows, f"{into}_tie"), free_name(rows, f"{into}_place")
    keys = [f"key{i}_" + tie for i in range(len(order))]
    keyed = rows.select("*", *[(F.col(o) if isinstance(o, str) else o).alias(k) for o, k in zip(order, keys)],
                        F.monotonically_increasing_id().alias(tie))
    ordered = keyed.repartitionByRange(*keys, tie).sortWithinPartitions(*keys, tie)
    placed = ordered.select(*columns, F.monotonically_increasing_id().alias(place))
    table = write_table(placed, run_dir(spark, "ordered"))
    part = F.shiftright(place, _PLACE_BITS)
    sizes = sorted(table.groupBy(part.alias("part")).count().collect())
    firsts, total = [], 0
    for key, count in sizes:
        firsts.append((key, total))
        total += count
    offsets = spark.createDataFrame(firsts, f"{tie} long, {into} long")
    within = F.col(place).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    numbered = table.withColumn(keys[0], part).join(F.broadcast(offsets), F.col(keys[0]) == F.col(tie))
    return numbered.select(*columns, (F.col(into) + within).alias(into))


def remove_run(spark: SparkSession, folder: str) -> None:
    """Remove a table that this run has written itself, under a name from ``run_dir``, and needs no more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
