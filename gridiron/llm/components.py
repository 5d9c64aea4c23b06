"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.plans.storage import read_table, write_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest node reachable (``root``) from each ``node`` that has a link.

    ``links`` has two columns of comparable ids, one row per link, in either order; rows
    with a null or a node's link to itself add nothing. Links are re-hung in turns, first
    from each node's larger neighbours to its smallest one, then from its smaller ones,
    until every node hangs on its root: a number of turns that grows with the logarithm of
    the largest component. Each turn is written to ``folder``, so no turn is ever repeated
    when an executor is lost.
    """
    spark = links.sparkSession
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))
    )
    before, turn = None, 0
    while True:
        path = f"{folder}/turn-{turn}"
        write_table(current.distinct(), path)
        stored = read_table(spark, path)
        # The same set of links as a turn ago: nothing moves any more.
        now = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stored
        before, turn = now, turn + 1
        both = stored.union(stored.select("root", "node"))
        lowest = both.groupBy(F.col("node").alias("n")).agg(F.min("root").alias("low"))
        lowest = lowest.select("n", F.least("n", "low").alias("low"))
        large = (
            both.where("root > node").join(lowest, F.col("node") == F.col("n")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        smallest = large.groupBy(F.col("node").alias("n")).agg(F.min("root").alias("low"))
        small = large.join(smallest, F.col("node") == F.col("n"))
        current = (
            small.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root")).union(smallest.toDF("node", "root"))
        )
