"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (``a``, ``b``) reaches, as ``node, component``.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its
    smallest neighbour, and then its smaller ones are. Links get no more, and the number of steps
    grows with the logarithm of the longest path. Nodes without links aren't in the result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        links = stored(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", F.col("b").alias("component")).distinct()
            )
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        raised = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        joined = raised.join(lowest, "a")
        links = joined.select("b", "low").filter("b > low").union(joined.select("a", "low")).toDF("a", "b").distinct()
