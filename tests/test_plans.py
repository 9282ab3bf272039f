"""Physical plans of the main reports: pruned scans, pushed filters, one
shuffle, and no Python stage."""

import re

from wheelhouse.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_plan(spark, sf001):
    text = plan(batch.daily_report(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    trips = next(s for s in schemas if "trip_id" in s)
    assert sorted(f.split(":")[0] for f in trips.split(",")) == ["start_time", "trip_duration", "trip_id", "user_type"]
    assert "EqualTo(station_name,METRO CITY CENTRE)" in text
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "PythonEval" not in text and "PythonUDF" not in text


def test_reports_stay_in_the_jvm(spark, sf001):
    for name in ["station_daily_net_flow", "duration_stats_exact", "source_file_manifest", "extract_links", "weather_fill_forward"]:
        text = plan(getattr(batch, name)(spark, sf001))
        assert "EvalPython" not in text, name


def test_trips_are_scanned_once(spark, sf001):
    for name in ["station_daily_net_flow", "station_running_balance", "duration_stats_exact"]:
        assert plan(getattr(batch, name)(spark, sf001)).count("FileScan parquet") == 1, name


def test_net_flow_single_shuffle(spark, sf001):
    text = plan(batch.station_daily_net_flow(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "SortMergeJoin" not in text


def test_bike_pairs_shuffle_trips_once(spark, sf001):
    """The last trips of each day come from the shuffle that orders the trips."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ["bike_relocations", "bike_idle_gaps"]:
            df = getattr(batch, name)(spark, sf001)
            df.collect()
            final = plan(df).split("== Initial Plan ==")[0]
            assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
