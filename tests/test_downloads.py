"""Downloaded climate files, the account of an ingest run, and ride files whose
types differ.  All contents are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F
from test_ingest import HEADER, ROW, zipped

from wheelhouse.plans import ingest
from wheelhouse.schemas import RIDE_HEADERS, WEATHER_HEADERS
from wheelhouse.sources.tables import scan_ride_files

HEADERS = list(WEATHER_HEADERS.values())
ANSWERS = "url string, file_name string, http_status int, content binary, error string"


def climate_csv(headers, rows, end="\n", last="\n"):
    return (end.join(",".join(f'"{v}"' for v in line) for line in [headers, *rows]) + last).encode()


def test_good_climate_files_are_landed_unchanged_and_loaded(spark, tmp_folder):
    day = ["CITY, WEST", "2024-01-05", "1.5", "-3.0", " -1.0", "", "M"]
    good = {
        "plain.csv": climate_csv(HEADERS, [day, day]),
        "reversed.csv": b"\xef\xbb\xbf" + climate_csv(HEADERS[::-1], [day[::-1]], "\r\n", "\r\n"),
        "no final break.csv": climate_csv(["Extra", *HEADERS], [["é", *day]], last=""),
        "header only.csv": climate_csv(HEADERS, []),
    }
    bad = {
        "page.csv": b"<html>busy</html>",
        "short line.csv": climate_csv(HEADERS, [day, day[:-1]]),
        "missing column.csv": climate_csv(HEADERS[1:], [day[1:]]),
        "latin.csv": climate_csv(["Extra", *HEADERS], [["x", *day]]).replace(b'"x"', b'"\xe9"'),
        "empty.csv": b"",
    }
    rows = [(f"u/{n}", n, 200, body, None) for n, body in (good | bad).items()]
    rows += [("u/500", "500.csv", 500, good["plain.csv"], None), ("u/lost", "lost.csv", None, None, "timed out"), ("u/none", "none.csv", None, None, None)]
    out = ingest.load_weather_downloads(spark, spark.createDataFrame(rows, ANSWERS), tmp_folder)

    for name, body in good.items():
        with open(f"{tmp_folder}/weather/{name}", "rb") as f:
            assert f.read() == body
    assert {n for n in os.listdir(f"{tmp_folder}/weather") if not n.startswith((".", "_"))} == set(good)
    loaded = [tuple(r) for r in out["weather"].collect()]
    value = ("CITY, WEST", 1.5, -3.0, -1.0, None, None, dt.date(2024, 1, 5))
    assert sorted(loaded, key=lambda r: r[-1]) == [(*value, n) for n in ("no final break.csv", "plain.csv", "plain.csv", "reversed.csv")]
    reasons = {r["file_name"]: r["reason"] for r in out["failed"].collect()}
    assert set(reasons) == set(bad) | {"500.csv", "lost.csv", "none.csv"}
    assert (reasons["500.csv"], reasons["lost.csv"], reasons["none.csv"]) == ("HTTP 500", "timed out", "not fetched")


def test_every_link_of_a_run_is_accounted_for(spark, tmp_folder):
    rides = f"{HEADER}\n{ROW}\n".encode()
    members = [("a 2024-01.csv", rides), ("b 2023-01.csv", rides), ("c 2024-02.csv", b"x,y\n1,2\n"), ("readme.txt", b"-")]
    bodies = {
        "full": (200, zipped(members)),
        "later": (200, zipped([("a 2024-01.csv", rides)])),
        "text": (200, zipped([("readme.txt", b"-")])),
        "empty": (200, zipped([])),
        "cut": (200, zipped(members)[:60]),
        "gone": (404, b"<html>"),
        "down": (None, None),
    }
    html = "".join(f"<a class='resource-url-analytics' href='{u}'>" for u in [*bodies, "full", "unknown"])
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    time = dt.datetime(2024, 1, 1)
    answers = spark.createDataFrame(
        [(i, u, time, status, body, None) for i, (u, (status, body)) in enumerate(bodies.items())],
        "archive_id long, url string, fetched_at timestamp_ntz, http_status int, content binary, error string",
    )
    run = ingest.ingest_rides(spark, pages, answers, tmp_folder)
    report = {r["url"]: tuple(r)[1:] for r in ingest.run_report(run).collect()}
    assert report == {
        # The file of the same name in the later archive takes the place of a 2024-01.csv.
        "full": (200, "ok", 2, 1, 0),
        "later": (200, "ok", 1, 0, 1),
        "text": (200, "no_rides", 0, 0, 0),
        "empty": (200, "no_rides", 0, 0, 0),
        "cut": (200, "unreadable", 0, 0, 0),
        "gone": (404, "failed", 0, 0, 0),
        "down": (None, "failed", 0, 0, 0),
        "unknown": (None, "not_fetched", 0, 0, 0),
    }


def test_ride_files_of_other_types_and_order_are_read_as_one(spark, tmp_folder):
    import pyarrow as pa
    import pyarrow.parquet as pq

    row = [1, 700, 7000, "01/05/2024 08:00", "A", 7001, "01/05/2024 08:10", "B", 55, "Casual Member"]
    columns = dict(zip(RIDE_HEADERS, row))
    doubles = {h: float(v) if h in ("Trip  Duration", "End Station Id") else v for h, v in reversed(columns.items())}
    files = {"trips 2024-01 (revised).parquet": columns, "trips+[x] 100% 2024-02.parquet": doubles}
    for name, values in files.items():
        pq.write_table(pa.table({h: [v, v] for h, v in values.items()}), f"{tmp_folder}/{name}")
    read = scan_ride_files(spark, tmp_folder)
    assert sorted(tuple(r) for r in read.collect()) == sorted((*row, name) for name in files for _ in range(2))
    assert read.filter(F.col("source_file").contains("(revised)")).count() == 2
