"""Column names, raw headers and declared schemas of the project's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw headers of a monthly ride CSV, in the order the ride table stores them,
# mapped to the table's column names.  "Trip  Duration" has two spaces.
RIDE_HEADERS = {
    "Trip Id": "trip_id",
    "Trip  Duration": "trip_duration",
    "Start Station Id": "start_station_id",
    "Start Time": "start_time",
    "Start Station Name": "start_station_name",
    "End Station Id": "end_station_id",
    "End Time": "end_time",
    "End Station Name": "end_station_name",
    "Bike Id": "bike_id",
    "User Type": "user_type",
}

RIDE_ID_COLUMNS = ["trip_id", "start_station_id", "end_station_id", "bike_id"]

# The raw trip table, one row per trip row as loaded from the monthly files.
TRIP_RECORDS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("trip_duration", T.LongType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Converted ride rows: as TRIP_RECORDS, but the duration is a double because
# some files write it as "123.0".
CONVERTED_RIDES = T.StructType(
    [T.StructField(f.name, T.DoubleType() if f.name == "trip_duration" else f.dataType) for f in TRIP_RECORDS.fields]
)

# Renames of the trip fact: each word capitalised.
RIDE_FACT_NAMES = {
    "trip_id": "Trip_Id",
    "trip_duration": "Trip_Duration",
    "start_station_id": "Start_Station_Id",
    "start_station_name": "Start_Station_Name",
    "end_station_id": "End_Station_Id",
    "end_station_name": "End_Station_Name",
    "bike_id": "Bike_Id",
    "user_type": "User_Type",
}

# Rider-type labels counted by the reports; matched exactly.
CASUAL = "Casual Member"
ANNUAL = "Annual Member"

# The city station whose weather the daily report joins.
CITY_STATION = "METRO CITY CENTRE"

# Raw weather columns used by the cleaning, as stored in the daily table, with
# the header each one has in the climate CSV files.
WEATHER_HEADERS = {
    "station_name": "Station Name",
    "date_time": "Date/Time",
    "max_temp_c": "Max Temp (°C)",
    "min_temp_c": "Min Temp (°C)",
    "mean_temp_c": "Mean Temp (°C)",
    "total_precip_mm": "Total Precip (mm)",
    "snow_on_grnd_cm": "Snow on Grnd (cm)",
}

WEATHER_COLUMNS = [
    "Station_Name",
    "Max_Temp_Degree_Celsius",
    "Min_Temp_Degree_Celsius",
    "Mean_Temp_Degree_Celsius",
    "Total_Precip_mm",
    "Snow_on_Grnd_cm",
    "Date",
]

# The staging table of raw trips, as declared for the bulk load.
STAGING_RIDES = T.StructType(
    [
        T.StructField("Trip_Id", T.LongType(), nullable=False),
        T.StructField("Trip_Duration", T.DoubleType()),
        T.StructField("Start_Station_Id", T.LongType()),
        T.StructField("Start_Time", T.StringType()),
        T.StructField("Start_Station_Name", T.StringType()),
        T.StructField("End_Station_Id", T.DoubleType()),
        T.StructField("End_Time", T.StringType()),
        T.StructField("End_Station_Name", T.StringType()),
        T.StructField("Bike_Id", T.LongType()),
        T.StructField("User_Type", T.StringType()),
    ]
)
