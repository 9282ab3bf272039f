"""Malformed archives, CSV files, pages and values, all made up for the test."""

import io
import warnings
import zipfile

import pytest
from test_ingest import  zipped
from wheelhouse.functions.numbers import decimal_double
from wheelhouse.functions.timeparse import iso_date, wall_clock
from wheelhouse.operators.graph import station_components, station_pagerank
from wheelhouse.sources import tables


def damaged():
    """A ZIP whose compressed member has changed bytes."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", b"some text " * 500)
    data = bytearray(buf.getvalue())
    data[40:60] = b"\xff" * 20
    return bytes(data)


def locked():
    """A ZIP whose member is marked as encrypted."""
    data = bytearray(zipped([("a.csv", b"text")]))
    data[6] |= 1
    data[data.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def test_values_with_white_space(spark):
    df = spark.createDataFrame([("\t1.5 ", "2024-01-02\n", "01/02/2024 08:00\n")], "n string, d string, t string")
    assert tuple(df.select(decimal_double("n"), iso_date("d"), wall_clock("t")).first()) == (1.5, None, None)


def test_weather_files_with_other_column_order_fail(spark, tmp_folder):
    for name, text in (("a.csv", "max,min\n9,1\n"), ("b.csv", "min,max\n1,9\n")):
        with open(f"{tmp_folder}/{name}", "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="header"):
        tables.scan_weather_csv(spark, tmp_folder).collect()


def test_long_chain_of_stations(spark):
    rides = spark.createDataFrame([(i, i + 1) for i in range(1, 12)], "Start_Station_Id long, End_Station_Id long")
    assert {r["component"] for r in station_components(rides).collect()} == {1}
    with pytest.raises(RuntimeError, match="steps"):
        station_pagerank(rides, max_steps=2)
