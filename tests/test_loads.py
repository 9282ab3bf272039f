"""Transform save modes, the staging load, merges, partitioned writes, the
incremental load and the streaming jobs, on rows built by the test."""

import os

import pytest
from pyspark.sql import functions as F

from wheelhouse.operators import clean, quality
from wheelhouse.plans import loads, restatements
from wheelhouse.schemas import TRIP_RECORDS
from wheelhouse.sources.storage import publish


def trip(i, start="01/05/2024 08:00", user="Casual Member", source="f 2024-01.parquet", duration=60):
    return (i, duration, 7000, start, "A", 7001, start, "B", 1, user, source)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_RECORDS)


def write_inputs(spark, folder, rows):
    trips_df(spark, rows).write.parquet(f"{folder}/rides")
    weather = spark.createDataFrame(
        [("CITY", "2024-01-05", "1.0", "0.0", "0.5", "0.0", "0")],
        "`Station Name` string, `Date/Time` string, `Max Temp (°C)` string, `Min Temp (°C)` string, `Mean Temp (°C)` string, `Total Precip (mm)` string, `Snow on Grnd (cm)` string",
    )
    weather.write.option("header", "true").csv(f"{folder}/weather")
    return f"{folder}/rides", f"{folder}/weather"


def test_staging_load_appends_and_refuses_nulls(spark, tmp_folder):
    table = "rides_stage_test"
    good = trips_df(spark, [trip(1), trip(2)])
    assert loads.staging_load(spark, good, table, f"{tmp_folder}/rides") == 2
    assert loads.staging_load(spark, good, table, f"{tmp_folder}/rides") == 2
    with pytest.raises(loads.LoadError):
        loads.staging_load(spark, trips_df(spark, [trip(3), trip(None)]), table, f"{tmp_folder}/rides")
    assert spark.table(table).count() == 4
    assert dict(spark.table(table).dtypes)["End_Station_Id"] == "double"
    report = loads.staging_loads(spark, {"bad": trips_df(spark, [trip(None)]), "good": good}, table, f"{tmp_folder}/rides")
    assert [tuple(r) for r in report.collect()] == [("bad", True, 0, 4), ("good", False, 2, 6)]


def test_staging_frame_raises_on_null_id(spark):
    with pytest.raises(Exception, match="Trip_Id is required"):
        loads.staging_frame(trips_df(spark, [trip(None)])).collect()


def test_merge_by_trip_id(spark, tmp_folder):
    base = [trip(1, source="a"), trip(1, source="a"), trip(2, source="a"), trip(None, source="a")]
    revised = [trip(1, source="a (revised)", duration=99), trip(3, source="a (revised)"), trip(None, source="a (revised)")]
    rides = clean.clean_rides(trips_df(spark, base + revised))
    merged = loads.merge_revisions(spark, rides, "merged_rides", tmp_folder)
    got = sorted(((r["Trip_Id"] or 0), r["Trip_Duration"], r["source_file"]) for r in merged.collect())
    assert got == [
        (0, 60, "a"),
        (0, 60, "a (revised)"),
        (1, 99, "a (revised)"),
        (1, 99, "a (revised)"),
        (2, 60, "a"),
        (3, 60, "a (revised)"),
    ]
    dup = clean.clean_rides(trips_df(spark, base + revised + [trip(3, source="b (revised)")]))
    with pytest.raises(loads.LoadError):
        loads.merge_revisions(spark, dup, "merged_twice", tmp_folder)
    assert spark.table("merged_twice").count() == 4


def test_a_stopped_write_leaves_the_old_table_whole(spark, tmp_folder):
    publish(spark, spark.range(5), "numbers", tmp_folder)
    with pytest.raises(Exception, match="stop"):
        publish(spark, spark.range(9, numPartitions=3).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id")), "numbers", tmp_folder)
    assert spark.table("numbers").count() == 5
    assert publish(spark, spark.range(7), "numbers", tmp_folder).count() == spark.table("numbers").count() == 7


def test_a_delivery_added_twice_counts_once_and_leaves_other_days(spark, tmp_folder):
    rows = [trip(1), trip(2, "01/06/2024 08:00"), trip(3, source="f 2024-02.parquet", duration=120), trip(None, source="f 2024-03.parquet")]
    first = restatements.keep_report(spark, trips_df(spark, rows), tmp_folder)
    report = sorted(tuple(r)[1:] for r in first.collect())
    assert report == [(60.0, 1, 0, 1, "2024-01", "2024-01", 1, 1), (80.0, 2, 0, 2, "2024-01", "2024-03", 3, 1)]
    assert sorted(tuple(r)[1:] for r in restatements.keep_report(spark, trips_df(spark, rows), tmp_folder).collect()) == report


def test_revision_changes(spark):
    rows = [trip(1), trip(1, user=None), trip(2, user=None), trip(3), trip(None)]
    name = "f (revised).parquet"
    rows += [trip(1, source=name, duration=61), trip(1, source=name, user=None), trip(2, source=name), trip(3, source=name, user=None), trip(4, source=name), trip(None, source=name)]
    got = {r["column_name"]: tuple(r)[2:] for r in quality.revision_changes(trips_df(spark, rows)).collect()}
    assert got["user_type"] == (4, 2, 2, 1, 1) and got["trip_duration"] == (4, 2, 1, 0, 0) and got["bike_id"] == (4, 2, 0, 0, 0)
    assert len(got) == 9


def test_partitioned_fact_overwrites_only_written_years(spark, tmp_folder):
    path = f"{tmp_folder}/fact"
    rows = [trip(1, "01/05/2023 08:00"), trip(2, "01/05/2024 08:00"), trip(3, "n/a")]
    counts = loads.partition_rides_fact(clean.clean_rides(trips_df(spark, rows)), path)
    assert sorted((r["Year"] or 0, r["rows"]) for r in counts.collect()) == [(0, 1), (2023, 1), (2024, 1)]
    again = loads.partition_rides_fact(clean.clean_rides(trips_df(spark, [trip(4, "02/05/2024 08:00"), trip(5, "03/05/2024 08:00")])), path)
    assert sorted((r["Year"] or 0, r["rows"]) for r in again.collect()) == [(0, 1), (2023, 1), (2024, 2)]


def _drop_files(spark, inbox, rows, tag):
    df = trips_df(spark, rows)
    for name in sorted({r[-1] for r in rows}):
        df.filter(F.col("source_file") == name).coalesce(1).write.mode("overwrite").parquet(f"{inbox}/{tag}-{abs(hash(name))}")


def test_incremental_ingest_survives_a_stop(spark, tmp_folder):
    inbox, table, ledger = f"{tmp_folder}/inbox", f"{tmp_folder}/fact", f"{tmp_folder}/done"
    part = trips_df(spark, [trip(1, source="f1"), trip(1, source="f1"), trip(2, source="f2")])
    part.write.partitionBy("source_file").parquet(inbox)
    loads.incremental_ingest(spark, inbox, table, ledger)
    trips_df(spark, [trip(3, source="f3")]).write.mode("append").partitionBy("source_file").parquet(inbox)
    # The run for f3 stopped after writing its facts, before recording it.
    from wheelhouse.sources.storage import land

    stopped = clean.clean_rides(trips_df(spark, [trip(3, source="f3")]))
    land(stopped, table, ["source_file"], stopped.schema)
    loads.incremental_ingest(spark, inbox, table, ledger)
    out = loads.incremental_ingest(spark, inbox, table, ledger)
    assert sorted(r["Trip_Id"] for r in out.collect()) == [1, 1, 2, 3]
    assert spark.read.parquet(ledger).count() == 3
