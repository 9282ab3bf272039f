"""PageRank and connected components on a small graph built by the test,
against a dense power iteration and a plain union-find."""

import numpy as np

from wheelhouse.operators import clean, graph
from wheelhouse.schemas import TRIP_RECORDS

# Trips as (start, end); 9 is only an end (it has no out-edges), 5 -> 5 is a
# self loop, and 20-21 form a separate component.
EDGES = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 9), (5, 5), (5, 1), (20, 21), (21, 20), (4, None)]


def rides(spark):
    rows = [(i, 60, a, "01/05/2024 08:00", "A", b, "01/05/2024 08:10", "B", 1, "Casual Member", "f") for i, (a, b) in enumerate(EDGES)]
    return clean.clean_rides(spark.createDataFrame(rows, TRIP_RECORDS))


def dense_pagerank(d=0.85):
    ids = sorted({x for e in EDGES for x in e if x is not None})
    ix = {s: i for i, s in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b in EDGES:
        if b is not None:
            w[ix[a], ix[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * ((r[out > 0] / out[out > 0]) @ w[out > 0] + r[out == 0].sum() / n)
    return {s: r[ix[s]] for s in ids}


def test_pagerank_matches_dense(spark):
    got = {r["station_id"]: r["rank"] for r in graph.station_pagerank(rides(spark)).collect()}
    want = dense_pagerank()
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-6
    for s, v in want.items():
        assert abs(got[s] - v) <= 1e-6 * v


def test_components(spark):
    got = {r["station_id"]: r["component"] for r in graph.station_components(rides(spark)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 1, 5: 1, 4: 4, 20: 20, 21: 20}
