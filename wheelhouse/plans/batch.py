"""Batch reports over the stored tables.

Each function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table (``trip_records.parquet``, ``weather_daily.parquet`` ...),
and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wheelhouse.operators import approx, bikes, clean, graph, learn, quality, report, stations
from wheelhouse.operators import trips as trip_ops
from wheelhouse.operators import weather as weather_ops
from wheelhouse.operators import files as files_ops
from wheelhouse.operators import links as links_ops
from wheelhouse.operators import members as members_ops
from wheelhouse.plans import ingest, loads, restatements, workflow
from wheelhouse.session import run_folder, shared_root
from wheelhouse.sources import archives
from wheelhouse.sources.storage import scratch_database, stored
from wheelhouse.sources.tables import read_table


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_records")


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_daily")


def rides_fact(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_rides(trips(spark, folder))


def city_weather_clean(spark: SparkSession, folder: str, as_written: bool = False) -> DataFrame:
    return clean.clean_weather(report.city_weather(weather(spark, folder)), as_written=as_written)


def clean_rides(spark: SparkSession, folder: str) -> DataFrame:
    return rides_fact(spark, folder)


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_weather(weather(spark, folder))


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.daily_report(rides_fact(spark, folder), city_weather_clean(spark, folder))


def daily_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    rides = clean.clean_rides(trips(spark, folder), as_written=True)
    return report.daily_report(rides, city_weather_clean(spark, folder, as_written=True), as_written=True)


def calendar_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.calendar_daily_report(rides_fact(spark, folder), city_weather_clean(spark, folder))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return report.weather_coverage(rides_fact(spark, folder), city_weather_clean(spark, folder))


# Trip analytics --------------------------------------------------------------


def monthly_member_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.monthly_member_trips(rides_fact(spark, folder))


def hourly_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.hourly_weekday_profile(rides_fact(spark, folder))


def year_over_year_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.year_over_year_monthly(rides_fact(spark, folder))


def duration_stats_exact(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.duration_stats_exact(rides_fact(spark, folder))


def duration_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.duration_consistency(rides_fact(spark, folder))


def long_trip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.long_trip_outliers(rides_fact(spark, folder))


def concurrent_trips_peak(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.concurrent_trips_peak(rides_fact(spark, folder))


def bike_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bikes.bike_usage_summary(rides_fact(spark, folder))


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    return bikes.bike_relocations(rides_fact(spark, folder))


def bike_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return bikes.bike_idle_gaps(rides_fact(spark, folder))


def station_daily_departures(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_daily_departures(rides_fact(spark, folder))


def station_daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_daily_net_flow(rides_fact(spark, folder))


def station_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_running_balance(stations.station_daily_net_flow(rides_fact(spark, folder)))


def station_rebalancing_needs(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_rebalancing_needs(rides_fact(spark, folder))


def station_bike_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return bikes.station_bike_inventory(rides_fact(spark, folder))


def od_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stations.od_pair_counts(rides_fact(spark, folder))


def top_start_stations_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return stations.top_start_stations_monthly(rides_fact(spark, folder))


def round_trips_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return stations.round_trips_by_station(rides_fact(spark, folder))


def casual_share_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return stations.casual_share_by_station(rides_fact(spark, folder))


def station_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_peak_hour(rides_fact(spark, folder))


def station_names_latest(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_names_latest(rides_fact(spark, folder))


def station_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_name_history(rides_fact(spark, folder))


# Data quality ------------------------------------------------------------------


def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedup_trips(trips(spark, folder))


def repeated_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_trip_ids(trips(spark, folder))


def late_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_trips(trips(spark, folder))


def source_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_file_manifest(trips(spark, folder))


def user_type_census(spark: SparkSession, folder: str) -> DataFrame:
    return quality.user_type_census(trips(spark, folder))


def required_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_key_check(trips(spark, folder))


# Weather -------------------------------------------------------------------------


def weather_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.weather_dedup(clean_weather(spark, folder))


def weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.weather_gaps(clean_weather(spark, folder))


def weather_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.weather_quality_flags(weather(spark, folder))


def weather_fill_forward(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.weather_fill_forward(clean_weather(spark, folder))


def city_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.city_weather_daily(clean_weather(spark, folder))


def rolling_7day_trips(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.rolling_7day_trips(rides_fact(spark, folder))


def trips_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.trips_by_temperature_band(rides_fact(spark, folder), clean_weather(spark, folder))


def trip_duration_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.trip_duration_by_weather(rides_fact(spark, folder), clean_weather(spark, folder))


def precipitation_effect(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.precipitation_effect(rides_fact(spark, folder), clean_weather(spark, folder))


# Catalogue, files and archives ---------------------------------------------------------


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return links_ops.extract_links(read_table(spark, folder, "catalog_pages"))


def link_changes(spark: SparkSession, folder: str) -> DataFrame:
    return links_ops.link_changes(read_table(spark, folder, "catalog_pages"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    return files_ops.list_files(read_table(spark, folder, "file_listing"))


def file_year(spark: SparkSession, folder: str) -> DataFrame:
    return files_ops.with_file_year(read_table(spark, folder, "file_listing"))


def recent_files(spark: SparkSession, folder: str) -> DataFrame:
    return files_ops.recent_files(read_table(spark, folder, "file_listing"))


def file_paths(spark: SparkSession, folder: str) -> DataFrame:
    return files_ops.file_paths(read_table(spark, folder, "file_listing"))


def fetch_urls(spark: SparkSession, folder: str) -> DataFrame:
    fetched = ingest.fetch_urls(spark, read_table(spark, folder, "catalog_pages"), read_table(spark, folder, "ride_archives"))
    return fetched.drop("archive_id")


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return archives.archive_inventory(read_table(spark, folder, "ride_archives"))


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    members, unreadable = archives.expand_archives(read_table(spark, folder, "ride_archives"))
    unreadable.write.parquet(run_folder(spark, "unreadable-archives"))
    return members


def flatten_members(spark: SparkSession, folder: str) -> DataFrame:
    return members_ops.flatten_members(expand_archives(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, ingest.convert(flatten_members(spark, folder)), "parsed")


def csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.write_converted(spark, _parsed(spark, folder), run_folder(spark, "converted"))


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejected_rows(_parsed(spark, folder))


def salvage_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.salvage(spark, flatten_members(spark, folder), run_folder(spark, "salvage"))


def land_by_year(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parsed(spark, folder)
    landing = run_folder(spark, "landing") + "/rides"
    return ingest.land_by_year(ingest.converted_rows(parsed), ingest.converted_files(parsed), landing)


def ingest_rides(spark: SparkSession, folder: str) -> DataFrame:
    out = ingest.ingest_rides(
        spark, read_table(spark, folder, "catalog_pages"), read_table(spark, folder, "ride_archives"), run_folder(spark, "landing")
    )
    return out["landed"]


def fetch_weather(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.fetch_weather(read_table(spark, folder, "weather_stations"))


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_weather(
        spark, read_table(spark, folder, "weather_stations"), weather(spark, folder), run_folder(spark, "landing")
    )


def load_weather_downloads(spark: SparkSession, folder: str) -> DataFrame:
    requests = fetch_weather(spark, folder)
    answers = ingest.latest_answers(read_table(spark, folder, "web_responses"), "response_id")
    return ingest.load_weather_downloads(spark, requests.join(answers, "url", "left"), run_folder(spark, "landing"))["weather"]


def ingest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    answers = read_table(spark, folder, "web_responses")
    archives_table = answers.withColumnRenamed("response_id", "archive_id")
    run = ingest.ingest_rides(spark, ingest.catalogue_pages(answers), archives_table, run_folder(spark, "landing"))
    return ingest.run_report(run)


def trip_validation(spark: SparkSession, folder: str) -> DataFrame:
    return loads.validate_trips(spark, trips(spark, folder), run_folder(spark, "validation"))


def conform_trips(spark: SparkSession, folder: str) -> DataFrame:
    return loads.conform_trips(spark, trips(spark, folder), run_folder(spark, "warehouse"))


def partition_rides_fact(spark: SparkSession, folder: str) -> DataFrame:
    return loads.partition_rides_fact(rides_fact(spark, folder), run_folder(spark, "warehouse") + "/rides_fact")


def merge_rides_fact(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{scratch_database(spark, 'merge')}.rides_fact"
    return loads.merge_revisions(spark, rides_fact(spark, folder), table, run_folder(spark, "warehouse"))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.keep_report(spark, trips(spark, folder), run_folder(spark, "warehouse"))


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revision_changes(trips(spark, folder))


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Two loads into a new staging table: all trips, which fails if any lacks its id, then those with an id."""
    rows = trips(spark, folder)
    inputs = {"all": rows, "with_id": rows.where("trip_id IS NOT NULL")}
    return loads.staging_loads(spark, inputs, f"{scratch_database(spark, 'staging')}.rides", run_folder(spark, "warehouse") + "/rides")


def etl_run(spark: SparkSession, folder: str) -> DataFrame:
    return workflow.etl_run(
        spark,
        read_table(spark, folder, "catalog_pages"),
        read_table(spark, folder, "ride_archives"),
        read_table(spark, folder, "weather_stations"),
        weather(spark, folder),
        run_folder(spark, "etl"),
        # Runs of one cluster wait for each other, and for a crashed one no longer than its lease.
        lease=workflow.RunLease(spark, f"{shared_root(spark)}/wheelhouse/etl-runs", wait=3600),
    )


def scheduled_etl_runs(spark: SparkSession, folder: str) -> DataFrame:
    stations, answers = read_table(spark, folder, "weather_stations"), read_table(spark, folder, "web_responses")
    return workflow.scheduled_runs(spark, stations, answers, run_folder(spark, "etl"))


# Approximate aggregates, graph and models ------------------------------------------------


def approx_distinct_bikes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_bikes_daily(rides_fact(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_duration_quantiles(rides_fact(spark, folder))


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_routes(rides_fact(spark, folder))


def station_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_pagerank(rides_fact(spark, folder))


def station_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_components(rides_fact(spark, folder))


def user_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learn.user_type_classifier(rides_fact(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learn.demand_forecast(rides_fact(spark, folder), clean_weather(spark, folder))


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learn.station_clusters(rides_fact(spark, folder))
