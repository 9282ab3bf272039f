"""Reading the stored tables and writing warehouse tables.

Tables are Parquet datasets under a folder, one per name.  Reads keep the
schema stored in the files, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

import re
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.functions import last_path_segment
from wheelhouse.schemas import RIDE_HEADERS, TRIP_RECORDS, WEATHER_HEADERS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_rides(spark: SparkSession, path: str) -> DataFrame:
    """Raw rides as Parquet, with the schema written in the files."""
    return spark.read.format("parquet").load(path)


def file_name() -> Column:
    """The name of the file a row was read from, which Spark gives percent-encoded."""
    return last_path_segment(F.col("_metadata.file_name"))


def scan_ride_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ride Parquet files under ``folder`` as one table, whatever the order
    and the types of their columns.

    Columns are matched by raw header and cast to the types of the trip table;
    a value that does not fit becomes NULL.  ``source_file`` is the file's
    name.  Spark cannot read whole and decimal numbers as one column, so files
    of equal types are read together.  Their types come from one footer each,
    read a few at a time: meant for monthly files, not for the many parts of
    a large table.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    # Characters with a meaning in path patterns stand for themselves here.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", r["path"]) for r in listed.select("path").collect()]
    with ThreadPool(8) as pool:
        schemas = pool.map(lambda path: spark.read.parquet(path).schema, paths)
    alike: dict[tuple, list[str]] = {}
    for path, schema in zip(paths, schemas):
        alike.setdefault(tuple(sorted((f.name, f.dataType.simpleString()) for f in schema)), []).append(path)
    wanted = {f.name: f.dataType for f in TRIP_RECORDS.fields}
    parts = [
        spark.read.parquet(*group).select(
            *[F.col(f"`{header}`").try_cast(wanted[name]).alias(name) for header, name in RIDE_HEADERS.items()],
            file_name().alias("source_file"),
        )
        for group in alike.values()
    ]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], TRIP_RECORDS))


def scan_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily climate CSV files: header row, comma separator, every column a string.

    All files must have their columns in one order; a file with another header
    fails the job instead of giving swapped values.
    """
    return (
        spark.read.format("csv")
        .option("header", "true")
        .option("sep", ",")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("encoding", "UTF-8")
        .load(path)
    )


def weather_to_headers(df: DataFrame) -> DataFrame:
    """Give the stored daily-weather columns their climate-CSV header names."""
    return df.withColumnsRenamed({k: v for k, v in WEATHER_HEADERS.items() if k in df.columns})


def weather_from_headers(df: DataFrame) -> DataFrame:
    """Give climate-CSV header names their stored daily-weather column names."""
    back = {v: k for k, v in WEATHER_HEADERS.items()}
    return df.withColumnsRenamed({k: v for k, v in back.items() if k in df.columns})


def folder_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
