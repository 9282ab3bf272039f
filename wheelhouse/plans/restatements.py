"""The daily report kept current as monthly files arrive.

Late trips restate days that were already reported.  The stored report keeps,
next to the figures of each day, the sums they come from and the deliveries
that gave them, so a delivery is added to the days it touches without reading
earlier trips again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.functions.names import year_month_in_name
from wheelhouse.operators.clean import CLEAN_RIDES_SQL, clean_rides
from wheelhouse.operators.report import member_count
from wheelhouse.schemas import ANNUAL, CASUAL
from wheelhouse.sources.storage import land, stored
from wheelhouse.sources.tables import folder_exists

SUMS = ["Casual_Member_Trips", "Annual_Member_Trips", "Total_Trips", "duration", "durations"]
STATE = (
    "Start_Date date, Casual_Member_Trips bigint, Annual_Member_Trips bigint, Total_Trips bigint, duration bigint, durations bigint,"
    " first_delivery string, last_delivery string, deliveries bigint, first_total_trips bigint, month string"
)


def delivered_days(trips: DataFrame) -> DataFrame:
    """What each delivery says about each start date; trips without a start date are left out."""
    delivery = F.coalesce(year_month_in_name("source_file"), F.lit(""))
    return clean_rides(trips).where("Start_Date IS NOT NULL").groupBy(delivery.alias("delivery"), "Start_Date").agg(
        member_count(CASUAL).alias("Casual_Member_Trips"),
        member_count(ANNUAL).alias("Annual_Member_Trips"),
        F.count("Trip_Id").alias("Total_Trips"),
        F.sum("Trip_Duration").alias("duration"),
        F.count("Trip_Duration").alias("durations"),
    )


def add_delivery(spark: SparkSession, days: DataFrame, delivery: str, report: str) -> None:
    """Add the ``days`` of one delivery to the report stored at ``report``, by month of the start date.

    Only months with such days are written, and in them other days are copied
    as they stand.  A day that already has the delivery is left alone, so a
    delivery may be added again after a stop.
    """
    month = F.date_format("Start_Date", "yyyy-MM")
    new = days.withColumn("month", month)
    touched = [m for (m,) in new.select("month").distinct().collect()]
    old = spark.read.schema(STATE).parquet(report).where(F.col("month").isin(touched)) if folder_exists(spark, report) else spark.createDataFrame([], STATE)
    o, n = old.alias("o"), new.alias("n")
    adds = F.col("n.Start_Date").isNotNull() & (F.col("o.last_delivery").isNull() | (F.col("o.last_delivery") < delivery))

    def total(c: str) -> Column:
        added = F.when(adds, F.col(f"n.{c}"))
        return F.coalesce(F.col(f"o.{c}") + added, f"o.{c}", added).alias(c)

    merged = o.join(n, "Start_Date", "full").select(
        "Start_Date",
        *map(total, SUMS),
        F.coalesce("o.first_delivery", F.lit(delivery)).alias("first_delivery"),
        F.when(adds, delivery).otherwise(F.col("o.last_delivery")).alias("last_delivery"),
        (F.coalesce("o.deliveries", F.lit(0)) + adds.cast("bigint")).alias("deliveries"),
        F.coalesce("o.first_total_trips", "n.Total_Trips").alias("first_total_trips"),
        month.alias("month"),
    )
    land(stored(spark, merged.coalesce(1), "restated-days"), report, ["month"])


def keep_report(spark: SparkSession, trips: DataFrame, root: str) -> DataFrame:
    """Add all deliveries among ``trips`` in order to the report at ``<root>/report`` and return it.

    A delivery is the first year and month in a file's name.  ``first_total_trips``
    is a day's total as its first delivery gave it.
    """
    days = stored(spark, delivered_days(trips).coalesce(1), "delivered-days", f"{root}/days")
    for delivery in sorted(d for (d,) in days.select("delivery").distinct().collect()):
        add_delivery(spark, days.where(F.col("delivery") == delivery).drop("delivery"), delivery, f"{root}/report")
    return spark.read.schema(STATE).parquet(f"{root}/report").select(
        "Start_Date", F.try_divide("duration", "durations").alias("Mean_Trip_Time"), "Casual_Member_Trips", "Annual_Member_Trips", "Total_Trips",
        "first_delivery", "last_delivery", "deliveries", "first_total_trips",
    )


REPORT_RESTATEMENTS_SQL = f"""WITH r AS ({CLEAN_RIDES_SQL}),
d AS (SELECT *, regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}', 0) AS delivery FROM r WHERE Start_Date IS NOT NULL),
f AS (SELECT *, min(delivery) OVER (PARTITION BY Start_Date) AS first FROM d)
SELECT Start_Date, avg(Trip_Duration) AS Mean_Trip_Time, count(Trip_Id) FILTER (User_Type = 'Casual Member') AS Casual_Member_Trips,
       count(Trip_Id) FILTER (User_Type = 'Annual Member') AS Annual_Member_Trips, count(Trip_Id) AS Total_Trips,
       min(delivery) AS first_delivery, max(delivery) AS last_delivery, count(DISTINCT delivery) AS deliveries,
       count(Trip_Id) FILTER (delivery = first) AS first_total_trips
FROM f GROUP BY Start_Date
"""
