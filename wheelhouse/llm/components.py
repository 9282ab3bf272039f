"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelhouse.sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other) but the roots themselves.

    A root is the smallest node of its component.  Each step joins every node
    to the smallest neighbour it knows, once among its larger neighbours and
    once among its smaller ones, until nothing changes; long chains take a
    logarithmic number of steps.  Every step is a written table.
    """
    spark = links.sparkSession
    tidy = lambda df: df.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where(
        "node != other"
    ).distinct()
    edges, before = stored(spark, tidy(links), "component-links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "root")
        before = state
        both = edges.union(edges.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        larger = both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = stored(spark, tidy(larger), "component-step")
        lowest = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(lowest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = stored(spark, tidy(smaller.union(lowest)), "component-links")
