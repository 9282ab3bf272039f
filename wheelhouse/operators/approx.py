"""Approximate aggregates: distinct bikes per day, duration quantiles and
the busiest routes.  All are mergeable sketches or partial aggregates, so
they combine map-side and never gather raw rows of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelhouse.operators.clean import CLEAN_RIDES_SQL
from wheelhouse.schemas import ANNUAL, CASUAL


def approx_distinct_bikes_daily(rides: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct bikes per start date.

    A theta sketch is exact while a day has fewer distinct bikes than its
    nominal entries (2 ** ``lg_nom_entries``) and has a relative standard
    error of about 1 / sqrt(entries) beyond, so small days are never off by a
    bike.  Sketches merge map-side like any partial aggregate.
    """
    return (
        rides.filter(F.col("Start_Date").isNotNull())
        .groupBy(F.col("Start_Date").alias("date"))
        .agg(F.theta_sketch_agg("Bike_Id", lg_nom_entries).alias("sketch"))
        .select("date", F.theta_sketch_estimate("sketch").cast("double").alias("approx_bikes"))
    )


def approx_duration_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of duration per member type (rank
    error at most n / accuracy), with the exact row count."""
    rows = rides.filter(F.col("Trip_Duration").isNotNull() & F.col("User_Type").isin(CASUAL, ANNUAL))
    q = F.percentile_approx("Trip_Duration", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("User_Type").alias("user_type")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "user_type",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_routes(rides: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` origin-destination pairs by trips.

    The pair counts are computed exactly with a partial aggregate (pairs are
    bounded by stations squared), which meets any error bound; the top-k is
    taken per partition and merged.
    """
    pairs = (
        rides.filter(F.col("End_Station_Id").isNotNull())
        .groupBy(F.col("Start_Station_Id").alias("start_station_id"), F.col("End_Station_Id").alias("end_station_id"))
        .agg(F.count(F.lit(1)).cast("double").alias("est_trips"))
    )
    return pairs.orderBy(F.col("est_trips").desc(), "start_station_id", "end_station_id").limit(top)


APPROX_DISTINCT_BIKES_DAILY_EXACT_SQL = f"""WITH r AS ({CLEAN_RIDES_SQL})
SELECT Start_Date AS date, CAST(count(DISTINCT Bike_Id) AS DOUBLE) AS approx_bikes FROM r WHERE Start_Date IS NOT NULL GROUP BY 1
"""
