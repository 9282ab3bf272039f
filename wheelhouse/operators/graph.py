"""The station-to-station trip graph: connected components and weighted PageRank.

Both are iterative DataFrame jobs over the edge list (one row per station
pair, aggregated from the trips), so their cost per step grows with the
number of pairs, not trips.  The per-station state is one small row per
station; lineage is cut with ``checkpoint()`` every few steps, into the
session's checkpoint folder, so a lost executor recomputes at most a few
steps.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.session import shared_root
from wheelhouse.sources.storage import stored

CHECKPOINT_EVERY = 5


def station_pairs(rides: DataFrame) -> DataFrame:
    """Number of trips ``w`` from each start station ``src`` to each end station ``dst``, unknown ones (NULL) included.

    Written once, so that stations and edges both come from one pass over the trips.
    """
    pairs = rides.groupBy(F.col("Start_Station_Id").alias("src"), F.col("End_Station_Id").alias("dst"))
    return stored(rides.sparkSession, pairs.agg(F.count(F.lit(1)).cast("double").alias("w")), "station-pairs")


def station_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("src", "dst")).alias("station_id")).filter(F.col("station_id").isNotNull()).distinct()


def trip_edges(pairs: DataFrame) -> DataFrame:
    """Weighted directed edges: trips from start station to end station."""
    return pairs.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def _cut(spark: SparkSession, df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        shared_root(spark)
        return df.checkpoint(eager=True)
    return df


def station_components(rides: DataFrame) -> DataFrame:
    """Each station with the smallest station id of its connected component.

    Labels start as the station's own id and repeatedly take the smallest
    label among neighbours until no label changes.
    """
    spark = rides.sparkSession
    pairs = station_pairs(rides)
    nodes = station_nodes(pairs)
    e = trip_edges(pairs).filter(F.col("src") != F.col("dst")).select("src", "dst")
    edges = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().cache()
    labels = nodes.select("station_id", F.col("station_id").alias("component")).cache()
    for step in itertools.count(1):
        offered = (
            edges.join(labels.withColumnRenamed("station_id", "src"), "src")
            .groupBy(F.col("dst").alias("station_id"))
            .agg(F.min("component").alias("offer"))
        )
        joined = labels.join(offered, "station_id", "left")
        changed = joined.filter(F.col("offer") < F.col("component")).limit(1).count()
        if not changed:
            break
        nxt = joined.select("station_id", F.least("component", F.coalesce("offer", "component")).alias("component"))
        nxt = _cut(spark, nxt, step) if step % CHECKPOINT_EVERY == 0 else nxt.cache()
        labels.unpersist()
        labels = nxt
    edges.unpersist()
    return labels


def station_pagerank(rides: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_steps: int = 200) -> DataFrame:
    """Weighted PageRank with the dangling stations' rank spread evenly.

    rank(b) = (1 - d) / N + d * (sum_a rank(a) w(a, b) / out(a) + dangling / N),
    iterated from the uniform vector until the L1 change is below ``tol``; an
    error if ``max_steps`` don't reach it.
    """
    spark = rides.sparkSession
    pairs = station_pairs(rides)
    nodes = station_nodes(pairs).cache()
    n = nodes.count()
    edges = trip_edges(pairs)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).cache()
    has_out = out.select(F.col("src").alias("station_id"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "station_id", "left").select(
        "station_id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ).cache()
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
    for step in range(1, max_steps + 1):
        flow = (
            norm.join(ranks.select(F.col("station_id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("station_id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1 - damping) / n + damping * dangling / n
        nxt = ranks.join(flow, "station_id", "left").select(
            "station_id",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        nxt = _cut(spark, nxt, step) if step % CHECKPOINT_EVERY == 0 else nxt.cache()
        # One action per step: the change, and the dangling mass for the next step.
        delta, dangling = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))
        ).collect()[0]
        ranks.unpersist()
        ranks = nxt.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_steps} steps")
    norm.unpersist()
    nodes.unpersist()
    return ranks.select("station_id", "rank")


# DuckDB statement of the components: every station walks the undirected
# edges; the walk's set of reached stations is its component.
STATION_COMPONENTS_SQL = """
WITH RECURSIVE r AS (SELECT * FROM trip_records),
s AS (SELECT CASE WHEN regexp_full_match(start_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN 1 END AS ok,
             start_station_id AS a, end_station_id AS b FROM r),
n AS (SELECT DISTINCT x AS station_id FROM (SELECT a AS x FROM s UNION ALL SELECT b FROM s) WHERE x IS NOT NULL),
e AS (SELECT DISTINCT a AS src, b AS dst FROM s WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
      UNION SELECT DISTINCT b, a FROM s WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b),
walk(station_id, reach) AS (SELECT station_id, station_id FROM n
                            UNION SELECT w.station_id, e.dst FROM walk w JOIN e ON e.src = w.reach)
SELECT station_id, min(reach) AS component FROM walk GROUP BY station_id
"""
