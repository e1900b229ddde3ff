"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.session import run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every end of ``links`` (a, b).

    In each round a node takes the least root among its neighbours' and then its root's own root, so
    even long chains close in a logarithmic number of rounds. Every round is written to the shared folder;
    only the number of changes reaches the Spark driver.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = write_table(both, run_dir(spark, "links"))
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")) \
        .select("node", F.least("node", "least").alias("root"))
    roots = write_table(roots, run_dir(spark, "roots"))
    while True:
        offers = both.join(roots.select(F.col("node").alias("b"), "root"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("offer"))
        nearer = roots.join(offers, "node").select("node", F.col("root").alias("old"), F.least("root", "offer").alias("root"))
        jumps = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = nearer.join(jumps, "root", "left").select("node", "old", F.least("root", "next").alias("root"))
        moved = write_table(moved, run_dir(spark, "roots"))
        roots = moved.select("node", "root")
        if moved.where("old <> root").isEmpty():
            return roots
