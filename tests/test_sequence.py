"""The chunked ordered helpers against plain Python on random rows: a hot
key spread over many days, NULL keys, equal values across day boundaries
and exact duplicate rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wheelhouse.operators.sequence import running_total, with_previous


def make_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([1, 1, 1, 1, 2, 3, None])  # key 1 is hot
        t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 6, 37))
        rows.append((key, t, t.date(), i, rnd.choice(["a", "b"]), rnd.randint(0, 3)))
    rows += rows[:20]  # exact repeats
    return rows


SCHEMA = "k long, t timestamp_ntz, day date, id long, v string, x int"


def brute(rows):
    """Per key: rows in (t, id) order with the previous row's v and id."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, group in by_key.items():
        group = sorted(set(group), key=lambda r: (r[1], r[3]))
        prev = None
        for r in group:
            out[(k, r[3])] = (prev[4] if prev else None, prev[3] if prev else None, prev is not None)
            prev = r
    return out


def test_with_previous_matches_python(spark):
    rows = make_rows(1)
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_previous(df, ["k"], "day", [F.col("t"), F.col("id")], ["v", "id"], distinct_rows=True).collect()
    assert len(got) == len(set(rows))
    assert {(r["k"], r["id"]): (r["prev_v"], r["prev_id"], r["has_prev"]) for r in got} == brute(rows)


def test_running_total_matches_python(spark):
    rows = list(set(make_rows(2)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["k"], r["id"]): r["total"] for r in running_total(df, ["k"], "day", [F.col("t"), F.col("id")], "x", "total").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        acc = 0
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[3])):
            acc += r[5]
            expected[(k, r[3])] = acc
    assert got == expected
