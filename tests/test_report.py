from oracle import assert_same, duck

from wheelhouse.operators import clean
from wheelhouse.plans import batch


def test_clean_rides_matches_sql(spark, sf001):
    assert_same(batch.clean_rides(spark, sf001), sf001, clean.CLEAN_RIDES_SQL)


def test_clean_weather_matches_sql(spark, sf001):
    assert_same(batch.clean_weather(spark, sf001), sf001, clean.CLEAN_WEATHER_SQL)


def test_report_law_members_never_exceed_total(spark, sf001):
    df = batch.daily_report(spark, sf001)
    assert df.filter("Casual_Member_Trips + Annual_Member_Trips > Total_Trips").count() == 0


def test_weather_coverage_explains_report_rows(spark, sf001):
    rows = batch.weather_coverage(spark, sf001).agg({"trip_days": "sum", "extra_report_rows": "sum"}).collect()[0]
    report_rows = batch.daily_report(spark, sf001).filter("Start_Date IS NOT NULL").count()
    assert report_rows == rows["sum(trip_days)"] + rows["sum(extra_report_rows)"]
