"""Fleet analytics per bike: usage, relocations between trips, idle gaps.

Consecutive trips of a bike are paired with ``sequence.with_previous``,
chunked by start day, so a bike with a very large number of trips is sorted
day by day rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelhouse.operators.clean import CLEAN_RIDES_SQL
from wheelhouse.operators.sequence import with_previous


def bike_usage_summary(rides: DataFrame) -> DataFrame:
    """Per bike: trips, total riding seconds, first and last start, distinct start stations."""
    return (
        rides.filter(F.col("Bike_Id").isNotNull())
        .groupBy(F.col("Bike_Id").alias("bike_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("Trip_Duration").alias("total_duration"),
            F.min("Start_Time").alias("first_start"),
            F.max("Start_Time").alias("last_start"),
            F.countDistinct("Start_Station_Id").alias("stations"),
        )
    )


def _pairs(rides: DataFrame) -> DataFrame:
    """Consecutive distinct trips of each bike, ordered by start time then
    trip id with NULLs last; each row carries the previous trip's end."""
    trips = rides.filter(F.col("Bike_Id").isNotNull() & F.col("Start_Time").isNotNull())
    return with_previous(
        trips,
        key=["Bike_Id"],
        chunk="Start_Date",
        order=[F.col("Start_Time"), F.col("Trip_Id").isNull(), F.col("Trip_Id")],
        carry=["End_Station_Id", "End_Time", "Trip_Id"],
        distinct_rows=True,
    ).filter(F.col("has_prev"))


def bike_relocations(rides: DataFrame) -> DataFrame:
    """Pairs of consecutive trips where the bike starts away from where it was left."""
    pairs = _pairs(rides)
    moved = F.col("prev_End_Station_Id").isNotNull() & (F.col("prev_End_Station_Id") != F.col("Start_Station_Id"))
    return pairs.filter(moved).select(
        F.col("Bike_Id").alias("bike_id"),
        F.col("prev_Trip_Id").alias("prev_trip_id"),
        F.col("Trip_Id").alias("next_trip_id"),
        F.col("prev_End_Station_Id").alias("from_station"),
        F.col("Start_Station_Id").alias("to_station"),
        F.col("prev_End_Time").alias("prev_end_time"),
        F.col("Start_Time").alias("next_start_time"),
    )


def bike_idle_gaps(rides: DataFrame) -> DataFrame:
    """Per bike: consecutive pairs, overlapping pairs, and the longest idle gap in minutes."""
    pairs = _pairs(rides)
    gap = F.when(F.col("prev_End_Time").isNotNull(), F.expr("timestampdiff(MINUTE, prev_End_Time, Start_Time)"))
    return pairs.groupBy(F.col("Bike_Id").alias("bike_id")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("prev_End_Time") > F.col("Start_Time"), True)).alias("overlaps"),
        F.max(gap).alias("max_gap_minutes"),
    )


def station_bike_inventory(rides: DataFrame) -> DataFrame:
    """The bikes parked at each station at the end of every day.

    A bike stands where its last trip ended, from the first midnight after
    that end until the day of its next trip; while a trip without an end
    station or end time is its last one, its place is unknown.  Trips are
    reduced to each bike's last one per day, these stays to arrivals and
    departures per station and day, and the days between two changes are
    filled in at the end, so no step orders raw trips.
    """
    trips = rides.filter(F.col("Bike_Id").isNotNull() & F.col("Start_Time").isNotNull())
    latest = F.max(F.struct("Start_Time", "End_Time", "End_Station_Id"))
    last_trips = trips.groupBy("Bike_Id", "Start_Date").agg(latest.alias("trip"))
    end, station = F.col("trip.End_Time"), F.col("trip.End_Station_Id")
    # A trip that ends at midnight exactly is over at the end of the day before.
    ended = F.when(end == F.date_trunc("day", end).cast("timestamp_ntz"), F.date_sub(F.to_date(end), 1)).otherwise(F.to_date(end))
    stays = last_trips.select(
        station.alias("station_id"),
        F.when(end.isNotNull(), F.greatest("Start_Date", ended)).alias("since"),
        F.lead("Start_Date").over(Window.partitionBy("Bike_Id").orderBy("Start_Date")).alias("until"),
    ).filter(F.col("station_id").isNotNull() & F.col("since").isNotNull() & (F.col("until").isNull() | (F.col("since") < F.col("until"))))
    changes = F.array(
        F.struct(F.col("since").alias("date"), F.lit(1).alias("change")), F.struct(F.col("until").alias("date"), F.lit(-1).alias("change"))
    )
    daily = (
        stays.select("station_id", F.explode(changes).alias("c"))
        .filter(F.col("c.date").isNotNull())
        .groupBy("station_id", "c.date")
        .agg(F.sum("c.change").alias("change"))
    )
    by_date = Window.partitionBy("station_id").orderBy("date")
    last_day = trips.agg(F.max("Start_Date").alias("day")).scalar()
    levels = (
        daily.withColumn("bikes", F.sum("change").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("last", F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), last_day))
        .withColumn("last", F.least("last", last_day))
        .filter((F.col("bikes") > 0) & (F.col("date") <= F.col("last")))
    )
    return levels.select(F.explode(F.sequence("date", "last")).alias("date"), "station_id", "bikes")


_R = f"WITH r AS ({CLEAN_RIDES_SQL})"

BIKE_USAGE_SUMMARY_SQL = f"""{_R}
SELECT Bike_Id AS bike_id, CAST(count(*) AS BIGINT) AS trips, CAST(sum(Trip_Duration) AS BIGINT) AS total_duration,
       min(Start_Time) AS first_start, max(Start_Time) AS last_start,
       CAST(count(DISTINCT Start_Station_Id) AS BIGINT) AS stations
FROM r WHERE Bike_Id IS NOT NULL GROUP BY 1
"""

# Brute force: every bike's last trip before each midnight.
STATION_BIKE_INVENTORY_SQL = f"""{_R},
t AS (SELECT DISTINCT Bike_Id, Start_Time, Start_Date, End_Time, End_Station_Id FROM r WHERE Bike_Id IS NOT NULL AND Start_Time IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(Start_Date), max(Start_Date), INTERVAL 1 DAY)) AS DATE) AS date FROM t),
k AS (SELECT *, lead(Start_Date) OVER (PARTITION BY Bike_Id ORDER BY Start_Time, End_Time NULLS FIRST, End_Station_Id NULLS FIRST) AS until FROM t)
SELECT d.date, End_Station_Id AS station_id, CAST(count(*) AS BIGINT) AS bikes
FROM d JOIN k ON k.Start_Date <= d.date AND (k.until IS NULL OR k.until > d.date)
WHERE End_Station_Id IS NOT NULL AND End_Time <= CAST(d.date + 1 AS TIMESTAMP)
GROUP BY 1, 2
"""
