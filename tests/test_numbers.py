"""Decimal text of the climate files against Python on random texts."""

import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wheelhouse.functions import decimal_double, truncated_int

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def python_value(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


TEXTS = st.one_of(
    st.floats(-60, 60, allow_nan=False).map(lambda v: f"{v:.1f}"),
    st.floats(-60, 60, allow_nan=False).map(lambda v: f" {v:.1f}"),
    st.sampled_from(["M", "", "T", "1e3", ".5", "5.", "-0.0", "NaN", "Infinity", "1,5", "--1", "+2"]),
    st.none(),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=60))
def test_decimal_text_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", decimal_double("s").alias("d"), truncated_int("s").alias("n")).collect()
    for r in rows:
        want = python_value(texts[r["i"]])
        assert r["d"] == want
        assert r["n"] == (None if want is None else int(np.trunc(want)))
