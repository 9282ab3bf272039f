"""Archive unpacking, flattening, CSV conversion, landing and link extraction
on small inputs built by the test.  All file contents are made up for the
test."""

import datetime as dt
import io
import os
import zipfile
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from wheelhouse.operators import files
from wheelhouse.plans import ingest
from wheelhouse.schemas import CONVERTED_RIDES

HEADER = "Trip Id,Trip  Duration,Start Station Id,Start Time,Start Station Name,End Station Id,End Time,End Station Name,Bike Id,User Type"
ROW = '1,700.0,7000,01/05/2024 08:00,"Dock, North",7001,01/05/2024 08:10,Dock South,55,Casual Member'


def zipped(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


ARCHIVE_COLUMNS = "archive_id long, url string, file_name string, fetched_at timestamp_ntz, http_status int, content_type string, content binary, error string"


def archive_table(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, f"u{i}", f"a{i}.zip", t, status, "application/zip", body, None) for i, status, body in rows], ARCHIVE_COLUMNS
    )


def test_land_by_year_replaces_only_its_files(spark, tmp_folder):
    def rows(name, n):
        return [(i, 1.0, 7000, "01/05/2024 08:00", "A", 7001, None, None, 1, "Casual Member", name) for i in range(n)]

    first = spark.createDataFrame(rows("trips 2024-01.parquet", 3) + rows("trips 2024-02.parquet", 2) + rows("trips 2023-12.parquet", 1), CONVERTED_RIDES)
    counted = lambda table: table.groupBy("source_file").agg(F.count("*").alias("rows"))
    header_only = spark.createDataFrame([("trips 2025-01.parquet", 0), ("trips 2019-01.parquet", 0)], "source_file string, rows long")
    landed = ingest.land_by_year(first, counted(first).union(header_only), f"{tmp_folder}/rides")
    assert sorted((r["destination"], r["rows"]) for r in landed.collect()) == [
        ("rides/2024/trips 2024-01.parquet", 3),
        ("rides/2024/trips 2024-02.parquet", 2),
        ("rides/2025/trips 2025-01.parquet", 0),
    ]
    for r in landed.collect():
        assert spark.read.parquet(f"{tmp_folder}/{r['destination']}").count() == r["rows"]
    again = spark.createDataFrame(rows("trips 2024-01.parquet", 4), CONVERTED_RIDES)
    ingest.land_by_year(again, counted(again), f"{tmp_folder}/rides")
    stored = spark.read.parquet(f"{tmp_folder}/rides/*/*").groupBy("source_file").count()
    assert {r[0]: r[1] for r in stored.collect()} == {"trips 2024-01.parquet": 4, "trips 2024-02.parquet": 2}


def test_recent_files_and_paths(spark):
    listing = spark.createDataFrame(
        [(f"/x/{n}", n, 1, dt.datetime(2024, 1, 1)) for n in ["a 2024.parquet", "Q1 2025.PARQUET", "b 2023.parquet", "w 2024.csv", "v.csv.csv"]],
        "path string, name string, length long, modified timestamp_ntz",
    )
    assert sorted(r["name"] for r in files.recent_files(listing).collect()) == ["a 2024.parquet"]
    paths = {r["name"]: (r["parquet_name"], r["destination"]) for r in files.file_paths(listing).collect()}
    assert paths["w 2024.csv"] == ("w 2024.parquet", "weather/w 2024.csv")
    assert paths["v.csv.csv"] == ("v.csv.parquet", None)
    assert paths["a 2024.parquet"] == (None, "rides/2024/a 2024.parquet")


def test_every_csv_is_converted_or_rejected(spark, tmp_folder):
    # Made-up files: a sound one, one with a header only, and one for each reason.
    bad_line, no_number = "1,2,3", ROW.replace("700.0", "abc")
    texts = {
        "a.csv": f"{HEADER}\n{ROW}\n{ROW}\n",
        "empty é.csv": HEADER,
        "ragged.csv": f"{HEADER}\n{ROW}\n{bad_line}\n\n{no_number}\n{ROW}\n",
        "number.csv": f"{HEADER}\n{no_number}\n,,,,,,,,,\n",
        "header.csv": "Trip Id\n1\n",
        "latin.csv": HEADER + "\n\xff",
    }
    table = spark.createDataFrame([(n, t.encode("latin-1" if n == "latin.csv" else "utf-8")) for n, t in texts.items()], "name string, content binary")
    parsed = ingest.convert(table)
    converted = ingest.write_converted(spark, parsed, f"{tmp_folder}/converted")
    assert converted.groupBy("source_file").count().collect() == [("a.parquet", 2)]
    for name, n in (("a", 2), ("empty é", 0)):
        one = spark.read.parquet(f"{tmp_folder}/converted/source_file={name}.parquet")
        assert one.count() == n and one.columns == CONVERTED_RIDES.fieldNames()[:-1]
    rejected = {tuple(r) for r in ingest.rejected_rows(parsed).collect()}
    assert rejected == {("ragged.csv", "ragged_row"), ("number.csv", "bad_number"), ("header.csv", "bad_header"), ("latin.csv", "not_utf8")}

    saved = ingest.salvage(spark, table, f"{tmp_folder}/salvage")
    assert sorted((r["source_file"], r["trip_id"]) for r in saved.fillna(0).collect()) == [("number.parquet", 0), ("ragged.parquet", 1), ("ragged.parquet", 1)]
    bad = sorted((r["name"], r["reason"], len(r["fields"])) for r in spark.read.parquet(f"{tmp_folder}/salvage/quarantine").collect())
    assert bad == [("number.csv", "bad_number", 10), ("ragged.csv", "bad_number", 10), ("ragged.csv", "ragged_row", 0), ("ragged.csv", "ragged_row", 3)]


def test_fetch_file_urls(spark, tmp_folder):
    import os

    from wheelhouse.sources.fetch import fetch

    good = os.path.join(tmp_folder, "a b.zip")
    with open(good, "wb") as f:
        f.write(b"PK-made-up")
    missing = os.path.join(tmp_folder, "missing.zip")
    urls = spark.createDataFrame([("file://" + good.replace(" ", "%20"),), ("file://" + missing,), ("file://" + good.replace(" ", "%20"),)], "url string")
    rows = {r["name"]: r for r in fetch(urls).collect()}
    assert set(rows) == {"a b.zip", "missing.zip"}
    assert rows["a b.zip"]["content"] == b"PK-made-up" and rows["a b.zip"]["error"] is None
    assert rows["missing.zip"]["content"] is None and rows["missing.zip"]["error"]
    with pytest.raises(Exception, match="missing.zip"):
        fetch(urls, on_error="raise").collect()


def test_a_restarted_fetch_asks_only_for_what_is_missing(spark, tmp_folder):
    from wheelhouse.sources import fetch

    for name in ("a", "b"):
        with open(f"{tmp_folder}/{name}", "w") as f:
            f.write(f"made-up {name}")
    urls = spark.createDataFrame([(f"file://{tmp_folder}/{n}",) for n in ("a", "b", "late", "a")] + [(None,)], "url string")
    read = lambda: {r["name"]: r["content"] for r in fetch.fetch_missing(urls, f"{tmp_folder}/answers", rounds=2, pause=0, batch=2).collect()}
    assert read() == {"a": b"made-up a", "b": b"made-up b", "late": None}
    # What was fetched is gone now, and what was missing is there.
    os.rename(f"{tmp_folder}/a", f"{tmp_folder}/late")
    assert read() == {"a": b"made-up a", "b": b"made-up b", "late": b"made-up a"}
    asked = spark.read.parquet(f"{tmp_folder}/answers").groupBy("name").count().collect()
    assert dict(asked) == {"a": 1, "b": 1, "late": 3}


def test_rides_from_addresses_to_landed_files(spark, tmp_folder):
    # A made-up catalogue page and archive.
    text = HEADER + "\n1,60,7000,01/05/2024 08:00,A,7001,01/05/2024 08:01,B,9,Casual Member\n"
    with open(f"{tmp_folder}/rides.zip", "wb") as f:
        f.write(zipped([("trips 2024-01.csv", text.encode())]))
    html = "".join(f"<a class='resource-url-analytics' href='file://{tmp_folder}/{n}.zip'>" for n in ("rides", "gone"))
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    out = ingest.ingest_rides(spark, pages, ingest.download_archives(spark, pages, pause=0), f"{tmp_folder}/landing")
    (landed,) = out["landed"].collect()
    assert (landed["destination"], landed["rows"]) == ("rides/2024/trips 2024-01.parquet", 1)
    assert spark.read.parquet(f"{tmp_folder}/landing/{landed['destination']}").count() == 1


def test_weather_from_requests_to_landed_files(spark, tmp_folder):
    # One made-up climate file; the station's other year is missing.
    station = [(7, "C7", "daily", 2023, 2025)]
    stations = spark.createDataFrame(station, "station_id long, climate_id string, timeframe string, first_year int, last_year int")
    (address,) = [r["url"] for r in ingest.fetch_weather(stations, host=f"file://{tmp_folder}").collect()]
    body = '"Station Name","Max Temp (°C)"\r\n"X"," 1.5"\r\n'
    path = unquote(address.removeprefix("file://"))
    os.makedirs(os.path.dirname(path))
    with open(path, "w", newline="") as f:
        f.write(body)
    ingest.land_downloads(ingest.download_weather(stations, host=f"file://{tmp_folder}"), tmp_folder)
    with open(f"{tmp_folder}/weather/climate-daily-C7-2024.csv", newline="") as f:
        assert f.read().rstrip() == body.rstrip()


def test_landed_weather_files_hold_their_lines(spark, sf001, tmp_folder):
    stations, lines = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("weather_stations", "weather_daily"))
    landed = ingest.ingest_weather(spark, stations, lines, tmp_folder)
    counts = {r["landed_path"]: r["count"] for r in landed.groupBy("landed_path").count().collect()}
    assert counts
    for path, n in counts.items():
        assert os.path.isfile(f"{tmp_folder}/{path}")
        assert spark.read.option("header", "true").csv(f"{tmp_folder}/{path}").count() == n
