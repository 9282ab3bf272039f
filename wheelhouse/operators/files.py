"""File listings: suffix filters, the year in a name, and landing destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelhouse.functions import file_year, parquet_name


def list_files(listing: DataFrame, suffix: str = ".zip") -> DataFrame:
    """Listed files whose name ends with ``suffix`` exactly (case-sensitive)."""
    return listing.filter(F.col("name").endswith(suffix)).select("path", "name", "length")


def with_file_year(listing: DataFrame) -> DataFrame:
    return listing.select("path", "name", file_year("name").alias("file_year"))


def recent_files(listing: DataFrame, suffix: str = ".parquet", min_year: int = 2024) -> DataFrame:
    """Files the landing step keeps: the suffix and a year of at least ``min_year``."""
    return with_file_year(listing).filter(F.col("name").endswith(suffix) & (F.col("file_year") >= min_year))


def destination(name: F.Column, year: F.Column, min_year: int = 2024, rides: str = "rides", weather: str = "weather") -> F.Column:
    """Landing key of a file: rides/<year>/<name> for Parquet, weather/<name> for CSV."""
    recent = year >= min_year
    return (
        F.when(name.endswith(".parquet") & recent, F.concat_ws("/", F.lit(rides), year.cast("string"), name))
        .when(name.endswith(".csv") & recent, F.concat_ws("/", F.lit(weather), name))
    )


def file_paths(listing: DataFrame, min_year: int = 2024) -> DataFrame:
    """Per listed file: its year, converted name and landing destination."""
    years = with_file_year(listing)
    return years.select(
        "path",
        "name",
        "file_year",
        parquet_name("name").alias("parquet_name"),
        destination(F.col("name"), F.col("file_year"), min_year).alias("destination"),
    )


_YEAR = r"CAST(NULLIF(regexp_extract(name, '(^|[^\p{L}\p{N}_])([0-9]{4})([^\p{L}\p{N}_]|$)', 2), '') AS INTEGER)"

LIST_FILES_SQL = "SELECT path, name, length FROM file_listing WHERE suffix(name, '.zip')"
FILE_YEAR_SQL = f"SELECT path, name, {_YEAR} AS file_year FROM file_listing"
RECENT_FILES_SQL = f"SELECT * FROM ({FILE_YEAR_SQL}) WHERE suffix(name, '.parquet') AND file_year >= 2024"
FILE_PATHS_SQL = f"""
SELECT path, name, file_year,
       CASE WHEN suffix(name, '.csv') THEN name[1:length(name) - 4] || '.parquet' END AS parquet_name,
       CASE WHEN suffix(name, '.parquet') AND file_year >= 2024 THEN 'rides/' || file_year || '/' || name
            WHEN suffix(name, '.csv') AND file_year >= 2024 THEN 'weather/' || name END AS destination
FROM ({FILE_YEAR_SQL})
"""
