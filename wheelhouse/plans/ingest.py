"""The extract jobs: catalogue links to fetched archives, unpacked members,
converted ride files landed by year; and the daily-climate downloads.

The network is a table here: a table of responses (one row per download
attempt, keyed by URL) answers each request, exactly as a fetch would, so the
same plan runs against stored responses or a table filled by a fetcher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelhouse.functions import file_year, last_path_segment
from wheelhouse.functions.names import parquet_name
from wheelhouse.operators.clean import clean_weather
from wheelhouse.operators.links import EXTRACT_LINKS_SQL, extract_links
from wheelhouse.operators.members import flatten_members
from wheelhouse.schemas import CONVERTED_RIDES
from wheelhouse.sources.archives import expand_archives
from wheelhouse.sources.climate import read_climate_file
from wheelhouse.session import run_folder
from wheelhouse.sources.fetch import fetch, fetch_missing
from wheelhouse.sources.ride_csv import parse_ride_csvs, salvage_ride_csvs
from wheelhouse.sources.storage import LARGE_VALUES, land, land_files, stored, write_empty
from wheelhouse.sources.tables import file_name, weather_from_headers, weather_to_headers

DEFAULT_MIN_YEAR = 2024
CATALOGUE_ADDRESS = "https://data.city-portal.test/dataset/ride-share-ridership-data"
CLIMATE_HOST = "https://climate.example.test"
# Query string of the daily-climate bulk download; station id and year are filled in.
CLIMATE_QUERY = "/climate_data/bulk_data_e.html?format=csv&stationID={station}&Year={year}&Month=10&Day=14&timeframe=2&submit=%20Download+Data"


def latest_keys(answers: DataFrame, number: str) -> DataFrame:
    """url and ``number`` of the latest answer of every URL, ties to the larger number."""
    return answers.groupBy("url").agg(F.max(F.struct("fetched_at", number)).alias("k")).select("url", F.col(f"k.{number}").alias(number))


def latest_answers(answers: DataFrame, number: str) -> DataFrame:
    """The latest answer of every URL, ties to the larger ``number``."""
    return answers.join(latest_keys(answers, number).select(number), number, "left_semi")


def catalogue_pages(answers: DataFrame, address: str = CATALOGUE_ADDRESS) -> DataFrame:
    """The pages of the catalogue among web answers: the latest answer of each, where it is good."""
    pages = answers.filter(F.substring_index("url", "?", 1) == address)
    good = latest_answers(pages, "response_id").filter(F.col("http_status") == 200)
    return good.select(F.col("response_id").alias("page_id"), F.col("content").cast("string").alias("html"))


def responses(links: DataFrame, archives: DataFrame) -> DataFrame:
    """Answer each distinct link with its latest response (ties to the larger id).

    Returns url, name, http_status, content, error and the archive_id of the
    response.  Only status 200 keeps a body; other statuses give
    ``HTTP <status>``, a NULL status gives the response's error text, and a
    URL without any response gives ``not fetched``.
    """
    urls = links.select(F.col("href").alias("url")).distinct()
    # Links are matched to answers by their keys; then the bodies are joined once.
    keys = urls.join(latest_keys(archives, "archive_id"), "url", "left")
    answers = archives.select("archive_id", "http_status", "content", "error")
    got = answers.join(keys.where("archive_id IS NOT NULL"), "archive_id")
    got = got.unionByName(keys.where("archive_id IS NULL"), allowMissingColumns=True)
    status = F.col("http_status")
    return got.select(
        "url",
        last_path_segment(F.col("url")).alias("name"),
        status.alias("http_status"),
        F.when(status == 200, F.col("content")).alias("content"),
        F.when(F.col("archive_id").isNull(), F.lit("not fetched"))
        .when(status.isNull(), F.col("error"))
        .when(status != 200, F.concat(F.lit("HTTP "), status.cast("string")))
        .alias("error"),
        "archive_id",
    )


def fetch_urls(spark: SparkSession, pages: DataFrame, archives: DataFrame, path: str | None = None) -> DataFrame:
    """Fetch every extracted link once and store the bodies before any use."""
    return stored(spark, responses(extract_links(pages), archives), "fetched", path, **LARGE_VALUES)


def ride_csvs(members: DataFrame) -> DataFrame:
    return members.filter(F.col("name").endswith(".csv"))


def convert(members: DataFrame) -> DataFrame:
    """Parse the flattened ``.csv`` members: typed trips plus one row per file."""
    return parse_ride_csvs(ride_csvs(members))


def converted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("lines").isNull()).select(*CONVERTED_RIDES.fieldNames())


def converted_files(parsed: DataFrame) -> DataFrame:
    """source_file and number of rows of every accepted file, files without rows included."""
    accepted = parsed.filter(F.col("lines").isNotNull() & F.col("reason").isNull())
    return accepted.select(parquet_name("name").alias("source_file"), F.col("lines").alias("rows"))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("lines").isNotNull() & F.col("reason").isNotNull()).select("name", "reason")


def without_rows(files: DataFrame, name: Column | str = "source_file") -> list[str]:
    """Names of the files that hold a header only."""
    return [n for (n,) in files.filter(F.col("rows") == 0).select(name).collect()]


def write_converted(spark: SparkSession, parsed: DataFrame, path: str) -> DataFrame:
    """One Parquet output per accepted file (a folder per ``source_file``), also for a file without rows."""
    rows = converted_rows(parsed)
    written = land(rows, path, ["source_file"], CONVERTED_RIDES)
    write_empty(rows, path, "source_file", without_rows(converted_files(parsed)))
    return written


def salvage(spark: SparkSession, members: DataFrame, path: str) -> DataFrame:
    """Recover the sound lines of the ride CSVs that the conversion rejects for single bad lines.

    Bad lines are written to ``<path>/quarantine`` with their file, the reason
    and their fields as they stand; none is padded or cut.  Returns the trips.
    """
    found = stored(spark, salvage_ride_csvs(ride_csvs(members)), "salvaged", f"{path}/lines")
    bad = found.filter(F.col("reason").isNotNull())
    bad.select("name", "reason", "fields").write.mode("overwrite").parquet(f"{path}/quarantine")
    return found.filter(F.col("reason").isNull()).select(*CONVERTED_RIDES.fieldNames())


def land_by_year(converted: DataFrame, files: DataFrame, path: str, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Land converted files with a recent year as ``<path>/<year>/<file>``.

    ``files`` lists them with their number of rows.  A rerun replaces only the
    files it writes.  Returns one row per landed file: destination (with
    ``rides`` for ``path``), source_file, file_year, rows.
    """
    year = file_year("source_file")
    recent = F.col("source_file").endswith(".parquet") & (year >= min_year)
    place = F.concat_ws("/", year.cast("string"), "source_file")
    keep, landed = converted.filter(recent), files.filter(recent)
    land_files(keep.select(*CONVERTED_RIDES.fieldNames(), place.alias("place")), path, "place", empty=without_rows(landed, place))
    return landed.select(F.concat_ws("/", F.lit("rides"), place).alias("destination"), "source_file", year.alias("file_year"), "rows")


def ingest_rides(
    spark: SparkSession,
    pages: DataFrame,
    archives: DataFrame,
    landing: str,
    min_year: int = DEFAULT_MIN_YEAR,
    max_depth: int = 2,
    work: str | None = None,
) -> dict[str, DataFrame]:
    """The rides extract end to end.  Every intermediate that is used twice
    (fetched bodies, unpacked members, parsed rows) is stored once, under
    ``work`` or ``<landing>/_work``."""
    work = work or f"{landing}/_work"
    fetched = fetch_urls(spark, pages, archives, f"{work}/fetched")
    downloads = fetched.filter(F.col("http_status") == 200).select("archive_id", "http_status", "content")
    members, unreadable = expand_archives(downloads, max_depth, f"{work}/members")
    flat = flatten_members(members)
    parsed = stored(spark, convert(flat), "parsed", f"{work}/parsed")
    converted = write_converted(spark, parsed, f"{work}/converted")
    landed = land_by_year(converted, converted_files(parsed), f"{landing}/rides", min_year)
    return {
        "fetched": fetched,
        "members": members,
        "unreadable": unreadable,
        "files": flat.drop("content"),
        "rejected": rejected_rows(parsed),
        "converted": converted,
        "landed": landed,
    }


def run_report(run: dict[str, DataFrame]) -> DataFrame:
    """What became of every link of an ``ingest_rides`` run: its answer, the
    outcome, and how many ride files its archive gave, had rejected and landed."""
    names = run["files"].filter(F.col("name").endswith(".csv")).select("archive_id", "name")
    rejected = run["rejected"].select("name", F.lit(1).alias("rejected"))
    landed = run["landed"].select(F.col("source_file").alias("parquet"), F.lit(1).alias("landed"))
    files = (
        names.join(rejected, "name", "left")
        .join(landed, parquet_name("name") == landed["parquet"], "left")
        .groupBy("archive_id")
        .agg(F.count(F.lit(1)).alias("csv_files"), F.count("rejected").alias("rejected"), F.count("landed").alias("landed"))
    )
    unreadable = run["unreadable"].select("archive_id", F.lit(True).alias("unreadable"))
    links = run["fetched"].select("url", "http_status", "archive_id").join(unreadable, "archive_id", "left").join(files, "archive_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("csv_files", "rejected", "landed")}
    outcome = (
        F.when(F.col("archive_id").isNull(), "not_fetched")
        .when(F.col("http_status").isNull() | (F.col("http_status") != 200), "failed")
        .when(F.col("unreadable"), "unreadable")
        .when(counts["csv_files"] == 0, "no_rides")
        .otherwise("ok")
    )
    return links.select("url", "http_status", outcome.alias("outcome"), *[c.alias(name) for name, c in counts.items()])


def fetch_weather(
    stations: DataFrame,
    first: int = 2018,
    last: int = 2024,
    min_year: int = DEFAULT_MIN_YEAR,
    host: str = CLIMATE_HOST,
) -> DataFrame:
    """One daily-climate request per station and year, the year filter applied first."""
    lo = F.greatest(F.col("first_year"), F.lit(first), F.lit(min_year))
    hi = F.least(F.coalesce(F.col("last_year"), F.lit(last)), F.lit(last))
    years = stations.filter(F.col("timeframe") == "daily").select(
        "station_id", "climate_id", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))).alias("year")
    )
    head, rest = CLIMATE_QUERY.split("{station}")
    middle, tail = rest.split("{year}")
    query = F.concat(F.lit(head), F.col("station_id").cast("string"), F.lit(middle), F.col("year").cast("string"), F.lit(tail))
    return years.select(
        "station_id",
        "climate_id",
        F.col("year").cast("int").alias("year"),
        F.concat(F.lit(host), query).alias("url"),
        F.format_string("climate-daily-%s-%d.csv", F.col("climate_id"), F.col("year")).alias("file_name"),
    )


#: CSV options under which values keep the spaces around them.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WEATHER_RAW_COLUMNS = [
    "station_name",
    "climate_id",
    "date_time",
    "max_temp_c",
    "min_temp_c",
    "mean_temp_c",
    "total_precip_mm",
    "snow_on_grnd_cm",
]


def ingest_weather(
    spark: SparkSession,
    stations: DataFrame,
    downloads: DataFrame,
    landing: str,
    min_year: int = DEFAULT_MIN_YEAR,
) -> DataFrame:
    """Request one file per station and year, land those whose name holds a
    year of at least ``min_year`` as ``<landing>/weather/<file>``, a CSV file
    with the climate headers, and return the landed lines with their path.

    ``downloads`` holds the downloaded lines, one row per CSV line with its
    ``source_file``; it stands in for the responses to the requests.
    """
    wanted = fetch_weather(stations, min_year=min_year).select(F.col("file_name").alias("source_file"))
    year = file_year("source_file")
    landed = downloads.join(wanted, "source_file", "left_semi").filter(F.col("source_file").endswith(".csv") & (year >= min_year))
    target, lines = f"{landing}/weather", weather_to_headers(landed)
    land_files(lines, target, "source_file", "csv", header="true", **KEEP_SPACES)
    back = read_landed_weather(spark, target, lines.drop("source_file").schema)
    names = landed.select("source_file").distinct()
    return back.join(names, "source_file", "left_semi").select(
        *WEATHER_RAW_COLUMNS, "source_file", F.concat(F.lit("weather/"), F.col("source_file")).alias("landed_path")
    )


def read_landed_weather(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Landed climate CSVs under their raw column names, each line with its file's name."""
    lines = spark.read.schema(schema).options(header="true", enforceSchema="false", **KEEP_SPACES).csv(path)
    return weather_from_headers(lines.select("*", file_name().alias("source_file")))


def download_archives(spark: SparkSession, pages: DataFrame, store: str | None = None, **options) -> DataFrame:
    """Fetch the links of ``pages`` over the network and return the answers as
    the table of responses that ``ingest_rides`` takes.

    Answers are kept at ``store``.  A run given the same place again asks only
    for links without a final answer.  ``options`` go to ``fetch_missing``.
    """
    links = extract_links(pages).select(F.col("href").alias("url"))
    return fetch_missing(links, store or run_folder(spark, "downloads"), **options).withColumn("archive_id", F.xxhash64("url"))


def land_downloads(downloads: DataFrame, landing: str) -> None:
    """Land the good answers of ``download_weather`` as ``<landing>/weather/<file>``, unchanged.

    The text writer ends every row with a separator, so each file's last
    character serves as that: nearly always a line break, hence one write.
    """
    text = F.col("content").cast("string")
    good = downloads.filter((F.col("http_status") == 200) & (F.length(text) > 0)).withColumn("last", F.right(text, F.lit(1)))
    for (last,) in good.select("last").distinct().collect():
        ended = good.filter(F.col("last") == last).select("file_name", text.substr(F.lit(1), F.length(text) - 1).alias("value"))
        land_files(ended, f"{landing}/weather", "file_name", "text", lineSep=last)


def load_weather_downloads(spark: SparkSession, downloads: DataFrame, landing: str) -> dict[str, DataFrame]:
    """Land the climate files among the answers of ``download_weather`` and
    load them as cleaned weather with each line's ``source_file``.

    Returns ``weather`` and ``failed``: the requests without a usable file and
    why, also written to ``<landing>/failed_requests``.  None stops the run.
    """
    read = stored(spark, downloads.withColumn("file", read_climate_file("content")), "weather-downloads")
    error = F.coalesce("error", F.concat(F.lit("HTTP "), F.col("http_status").cast("string")), F.lit("not fetched"))
    reason = F.when(F.col("http_status") == 200, F.col("file.problem")).otherwise(error)
    failed = read.select("url", "file_name", "http_status", reason.alias("reason")).filter(F.col("reason").isNotNull())
    good = read.filter((F.col("http_status") == 200) & F.col("file.problem").isNull())
    land_downloads(good, landing)
    lines = good.select(F.col("file_name").alias("source_file"), F.explode("file.lines").alias("line")).select("line.*", "source_file")
    return {
        "weather": clean_weather(lines, keep=("source_file",)),
        "failed": stored(spark, failed, "failed_requests", f"{landing}/failed_requests"),
    }


# DuckDB statements of the requests and the landed weather lines.
FETCH_WEATHER_SQL = f"""
WITH s AS (SELECT station_id, climate_id, greatest(first_year, 2018, {DEFAULT_MIN_YEAR}) AS lo,
                  least(coalesce(last_year, 2024), 2024) AS hi FROM weather_stations WHERE timeframe = 'daily'),
y AS (SELECT station_id, climate_id, unnest(CASE WHEN lo <= hi THEN generate_series(lo, hi) ELSE [] END) AS year FROM s)
SELECT station_id, climate_id, CAST(year AS INTEGER) AS year,
       '{CLIMATE_HOST}/climate_data/bulk_data_e.html?format=csv&stationID=' || station_id || '&Year=' || year
         || '&Month=10&Day=14&timeframe=2&submit=%20Download+Data' AS url,
       'climate-daily-' || climate_id || '-' || year || '.csv' AS file_name
FROM y
"""

INGEST_WEATHER_SQL = f"""
WITH req AS ({FETCH_WEATHER_SQL})
SELECT station_name, climate_id, date_time, max_temp_c, min_temp_c, mean_temp_c, total_precip_mm, snow_on_grnd_cm,
       source_file, 'weather/' || source_file AS landed_path
FROM weather_daily
WHERE source_file IN (SELECT file_name FROM req) AND suffix(source_file, '.csv')
  AND CAST(NULLIF(regexp_extract(source_file, '(^|[^\\p{{L}}\\p{{N}}_])([0-9]{{4}})([^\\p{{L}}\\p{{N}}_]|$)', 2), '') AS INTEGER) >= {DEFAULT_MIN_YEAR}
"""

FETCH_URLS_SQL = f"""WITH {EXTRACT_LINKS_SQL.removeprefix("WITH ").split(chr(10) + "SELECT page_id, pos, href FROM links")[0]},
u AS (SELECT DISTINCT href AS url FROM links),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, archive_id DESC) AS rk
                     FROM ride_archives) WHERE rk = 1)
SELECT u.url, url_decode(regexp_extract(split_part(u.url, '?', 1), '[^/]*$', 0)) AS name, a.http_status,
       CASE WHEN a.http_status = 200 THEN a.content END AS content,
       CASE WHEN a.archive_id IS NULL THEN 'not fetched' WHEN a.http_status IS NULL THEN a.error
            WHEN a.http_status <> 200 THEN 'HTTP ' || a.http_status END AS error
FROM u LEFT JOIN a ON a.url = u.url
"""


def download_weather(stations: DataFrame, min_year: int = DEFAULT_MIN_YEAR, host: str = CLIMATE_HOST) -> DataFrame:
    """Fetch the daily-climate files over the network: the requests of
    ``fetch_weather``, fetched on the executors with failed years recorded,
    not fatal.  Returns the request columns with http_status, content and error."""
    requests = fetch_weather(stations, min_year=min_year, host=host)
    got = fetch(requests, on_error="record").drop("name")
    return requests.join(got, "url", "left")
