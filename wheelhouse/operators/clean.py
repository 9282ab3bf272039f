"""Cleaning of raw trips and raw daily weather into typed tables.

Both cleanings are single projections: no row is dropped, merged or
deduplicated, and every value that cannot be read becomes NULL rather than an
error, whatever the session's ANSI or time-zone settings.

``as_written=True`` reproduces the historical warehouse tables, which carry
three defects: the snow depth holds the minimum temperature, the mean
temperature is left as text, and the trip fact has no ``Year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelhouse.functions import decimal_float, iso_date, truncated_int, wall_clock
from wheelhouse.schemas import RIDE_FACT_NAMES, RIDE_HEADERS
from wheelhouse.sources.tables import weather_from_headers


def rides_from_headers(df: DataFrame) -> DataFrame:
    """Map raw ride-file headers (``Trip Id`` ...) to the stored column names."""
    return df.withColumnsRenamed({k: v for k, v in RIDE_HEADERS.items() if k in df.columns})


def clean_rides(rides: DataFrame, as_written: bool = False) -> DataFrame:
    """Raw trip rows to the trip fact.

    Columns are renamed with each word capitalised and their values pass
    unchanged; ``Start_Time`` and ``End_Time`` are the wall-clock times,
    ``Start_Date`` the start's date and ``Year`` its year.  Columns the fact
    does not know pass through at the end.
    """
    df = rides_from_headers(rides)
    known = list(RIDE_FACT_NAMES) + ["start_time", "end_time"]
    extra = [c for c in df.columns if c not in known]
    # The times are parsed in their own projection, so the start time is
    # parsed once and its date and year are read off the parsed value.
    parsed = df.select(
        *[F.col(src).alias(dst) for src, dst in RIDE_FACT_NAMES.items()],
        wall_clock("start_time").alias("Start_Time"),
        wall_clock("end_time").alias("End_Time"),
        *extra,
    )
    cols = [F.col(c) for c in RIDE_FACT_NAMES.values()]
    cols += [F.col("Start_Time"), F.col("End_Time"), F.col("Start_Time").cast("date").alias("Start_Date")]
    if not as_written:
        cols.append(F.year("Start_Time").alias("Year"))
    return parsed.select(*cols, *extra)


def clean_weather(weather: DataFrame, as_written: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw daily weather lines to seven typed columns.

    Temperatures and precipitation are decimal text read into 32-bit floats,
    snow depth is truncated toward zero to an integer, and ``Date`` is the
    ``yyyy-MM-dd`` date.  Accepts either the stored column names or the
    climate-CSV headers.  Columns named in ``keep`` follow unchanged.
    """
    df = weather_from_headers(weather)
    if as_written:
        mean = F.col("mean_temp_c")
        snow = truncated_int("min_temp_c")
    else:
        mean = decimal_float("mean_temp_c")
        snow = truncated_int("snow_on_grnd_cm")
    return df.select(
        F.col("station_name").alias("Station_Name"),
        decimal_float("max_temp_c").alias("Max_Temp_Degree_Celsius"),
        decimal_float("min_temp_c").alias("Min_Temp_Degree_Celsius"),
        mean.alias("Mean_Temp_Degree_Celsius"),
        decimal_float("total_precip_mm").alias("Total_Precip_mm"),
        snow.alias("Snow_on_Grnd_cm"),
        iso_date("date_time").alias("Date"),
        *keep,
    )


# DuckDB statements of the two cleanings over the stored tables, used by the
# tests as independent statements of what the cleanings return.
CLEAN_RIDES_SQL = r"""
SELECT Trip_Id, Trip_Duration, Start_Station_Id, Start_Station_Name, End_Station_Id, End_Station_Name,
       Bike_Id, User_Type, Start_Time, End_Time,
       CAST(Start_Time AS DATE) AS Start_Date, CAST(year(Start_Time) AS INTEGER) AS Year, source_file
FROM (
  SELECT trip_id AS Trip_Id, trip_duration AS Trip_Duration, start_station_id AS Start_Station_Id,
         start_station_name AS Start_Station_Name, end_station_id AS End_Station_Id,
         end_station_name AS End_Station_Name, bike_id AS Bike_Id, user_type AS User_Type,
         CASE WHEN regexp_full_match(start_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(start_time, '%m/%d/%Y %H:%M') END AS Start_Time,
         CASE WHEN regexp_full_match(end_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(end_time, '%m/%d/%Y %H:%M') END AS End_Time,
         source_file
  FROM trip_records
) r
"""

_NUM = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _duck_float(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS FLOAT) END"


def _duck_int(c: str) -> str:
    return f"CAST(trunc(CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END) AS INTEGER)"


def clean_weather_sql(source: str = "weather_daily", as_written: bool = False) -> str:
    mean = "mean_temp_c" if as_written else _duck_float("mean_temp_c")
    snow = _duck_int("min_temp_c") if as_written else _duck_int("snow_on_grnd_cm")
    return f"""
SELECT station_name AS Station_Name,
       {_duck_float('max_temp_c')} AS Max_Temp_Degree_Celsius,
       {_duck_float('min_temp_c')} AS Min_Temp_Degree_Celsius,
       {mean} AS Mean_Temp_Degree_Celsius,
       {_duck_float('total_precip_mm')} AS Total_Precip_mm,
       {snow} AS Snow_on_Grnd_cm,
       CASE WHEN regexp_full_match(date_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(date_time, '%Y-%m-%d') AS DATE) END AS Date
FROM {source}
"""


CLEAN_WEATHER_SQL = clean_weather_sql()
