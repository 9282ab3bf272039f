"""The wall-clock parse against Python's strptime on random texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wheelhouse.functions import iso_date, wall_clock

SHAPE = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}")


def python_parse(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %H:%M")
    except ValueError:
        return None


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


TEXTS = st.one_of(
    st.builds(lambda m, d, y, h, mi: f"{m}/{d}/{y} {h}:{mi}", two(0, 13), two(0, 32), st.integers(1999, 2026).map(str), two(0, 25), two(0, 61)),
    st.builds(lambda m, d: f"{m}/{d}/2024 8:05", st.integers(1, 12).map(str), st.integers(1, 28).map(str)),
    st.sampled_from(["n/a", "", "02/29/2023 10:00", "02/29/2024 10:00", "12/31/2024 23:59:00", " 01/01/2024 00:00"]),
    st.none(),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=80))
def test_wall_clock_matches_strptime(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["t"] for r in df.select("i", wall_clock("s").alias("t")).collect()}
    assert got == {i: python_parse(t) for i, t in enumerate(texts)}


def test_iso_date(spark):
    texts = ["2024-02-29", "2023-02-29", "2023/03/01", "n/a", None, "2024-12-31"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r["d"] for r in df.select("i", iso_date("s").alias("d")).orderBy("i").collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(2024, 12, 31)]
