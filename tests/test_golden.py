"""The daily report on a small hand-built fixture, in both modes.

Rides and weather rows are made up for the test; each row exercises one rule
(a trip over midnight, a NULL id, a NULL duration, case-sensitive types, a
repeated id, a time in the spring-forward hour, an unparsable time, and
weather values that are missing or not numbers).
"""

import datetime as dt

import pytest

from wheelhouse.operators import clean
from wheelhouse.schemas import TRIP_RECORDS

D = dt.date
RIDES = [
    (1, 600, "01/01/2024 08:00", "01/01/2024 08:10", "Annual Member"),
    (2, 1200, "01/01/2024 23:50", "01/02/2024 00:10", "Casual Member"),
    (None, 300, "01/01/2024 09:00", "01/01/2024 09:05", "Casual Member"),
    (4, None, "01/02/2024 10:00", None, "Annual Member"),
    (5, 100, "01/02/2024 11:00", "01/02/2024 11:01", "annual member"),
    (5, 200, "01/02/2024 12:00", "01/02/2024 12:03", None),
    (7, 0, "03/10/2024 02:30", "03/10/2024 02:30", "Casual Member"),
    (8, 50, "n/a", "n/a", "Annual Member"),
]
WEATHER = [
    ("CITY", "2024-01-01", "1.5", "-3.7", "-1.1", "0.4", "12"),
    ("CITY", "2024-01-02", "M", "-0.4", "2.0", None, None),
    ("CITY", "2024-01-05", "4.0", "1.9", "3.0", "0.0", "0"),
    ("CITY", "n/a", "1.0", "1.0", "1.0", "1.0", "1"),
]
WEATHER_COLUMNS = "station_name string, date_time string, max_temp_c string, min_temp_c string, mean_temp_c string, total_precip_mm string, snow_on_grnd_cm string"


def rides(spark):
    rows = [(i, d, 7000, s, "A", 7001, e, "B", 1, t, "f.parquet") for i, d, s, e, t in RIDES]
    return spark.createDataFrame(rows, TRIP_RECORDS)


def weather(spark, extra=()):
    return spark.createDataFrame(WEATHER + list(extra), WEATHER_COLUMNS)


def approx(v):
    return None if v is None else round(float(v), 4)


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto", "Asia/Kolkata"])
def test_wall_clock_times_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        fact = clean.clean_rides(rides(spark))
        row = fact.filter(fact.Trip_Id == 7).collect()[0]
        assert row["Start_Time"] == dt.datetime(2024, 3, 10, 2, 30)
        assert row["Start_Date"] == D(2024, 3, 10)
        assert fact.count() == len(RIDES)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_clean_rides_rejects_near_miss_times(spark):
    texts = ["1/5/2024 8:00", "01/05/2024 08:00:00", "02/30/2023 10:00", "01/05/2024 24:00", "", None, "01/05/2024 23:59"]
    rows = [(i, 1, 7000, t, "A", 7001, t, "B", 1, "Casual Member", "f") for i, t in enumerate(texts)]
    got = [r["Start_Time"] for r in clean.clean_rides(spark.createDataFrame(rows, TRIP_RECORDS)).orderBy("Trip_Id").collect()]
    assert got == [None] * 6 + [dt.datetime(2024, 1, 5, 23, 59)]
