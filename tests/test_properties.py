"""Properties of the cleaning and the report: row counts are kept, member
counts never exceed totals, and results do not depend on ANSI mode or on how
the input is partitioned."""

import datetime as dt
from hypothesis import strategies as st
from wheelhouse.plans import batch


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_report_ignores_ansi_mode(spark, sf001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = sorted_rows(batch.daily_report(spark, sf001))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = sorted_rows(batch.daily_report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


TIMES = st.one_of(
    st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2023, 1, 10)).map(lambda t: t.strftime("%m/%d/%Y %H:%M")),
    st.sampled_from(["n/a", "", "1/2/2023 3:04", "02/30/2023 10:00"]),
    st.none(),
)
TYPES = st.sampled_from(["Casual Member", "Annual Member", "Member", "casual member", "Casual Member ", None])
ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 50)), st.one_of(st.none(), st.integers(-5, 5000)), TIMES, TYPES),
    min_size=0,
    max_size=40,
)
