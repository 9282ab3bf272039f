"""Consecutive-trip pairs against a brute-force window over whole bikes.

The order of trips that tie on (start time, trip id) is left open, so bikes
holding such ties are compared only on their untied structure: they are left
out of the comparison here, and the chunked pairing is also checked on rows
built by the test with pairs crossing midnight.
"""

import datetime as dt

from oracle import duck, rows_of

from wheelhouse.operators import bikes, clean
from wheelhouse.plans import batch
from wheelhouse.schemas import TRIP_RECORDS

BRUTE = f"""
WITH r AS ({clean.CLEAN_RIDES_SQL}),
d AS (SELECT DISTINCT * FROM r WHERE Bike_Id IS NOT NULL AND Start_Time IS NOT NULL),
tied AS (SELECT DISTINCT Bike_Id FROM d GROUP BY Bike_Id, Start_Time, Trip_Id HAVING count(*) > 1),
p AS (SELECT *, lag(End_Station_Id) OVER w AS pe, lag(End_Time) OVER w AS pt, lag(Trip_Id) OVER w AS pid,
             row_number() OVER w AS rn
      FROM d WHERE Bike_Id NOT IN (SELECT Bike_Id FROM tied)
      WINDOW w AS (PARTITION BY Bike_Id ORDER BY Start_Time, Trip_Id NULLS LAST))
"""

RELOC = BRUTE + """
SELECT Bike_Id, pid, Trip_Id, pe, Start_Station_Id, pt, Start_Time FROM p
WHERE rn > 1 AND pe IS NOT NULL AND pe <> Start_Station_Id
"""

GAPS = BRUTE + """
SELECT Bike_Id, count(*), count(*) FILTER (WHERE pt > Start_Time),
       max(CASE WHEN pt IS NOT NULL THEN date_diff('minute', pt, Start_Time) END)
FROM p WHERE rn > 1 GROUP BY Bike_Id
"""


def _k(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def _tied(folder):
    _, rows = duck(folder, BRUTE + " SELECT Bike_Id FROM tied")
    return {r[0] for r in rows}


def test_relocations_match_brute_force(spark, sf001):
    tied = _tied(sf001)
    got = sorted((r for r in rows_of(batch.bike_relocations(spark, sf001)) if r[0] not in tied), key=_k)
    _, expected = duck(sf001, RELOC)
    assert got == sorted((tuple(r) for r in expected), key=_k)


def test_idle_gaps_match_brute_force(spark, sf001):
    tied = _tied(sf001)
    got = sorted((r for r in rows_of(batch.bike_idle_gaps(spark, sf001)) if r[0] not in tied), key=_k)
    _, expected = duck(sf001, GAPS)
    assert got == sorted((tuple(r) for r in expected), key=_k)


def test_pairs_cross_midnight(spark):
    def trip(i, start, end, s, e):
        return (i, 60, s, start, "A", e, end, "B", 1, "Casual Member", "f.parquet")

    rows = [
        trip(1, "01/01/2024 23:50", "01/02/2024 00:10", 7000, 7001),
        trip(2, "01/02/2024 00:05", "01/02/2024 00:20", 7002, 7003),  # starts before trip 1 ends
        trip(3, "01/05/2024 10:00", "01/05/2024 10:30", 7003, 7003),
        trip(None, "01/05/2024 10:00", None, 7009, None),  # NULL id sorts last among ties
    ]
    df = clean.clean_rides(spark.createDataFrame(rows, TRIP_RECORDS))
    reloc = sorted(rows_of(bikes.bike_relocations(df)), key=lambda r: r[6])
    assert [(r[1], r[2], r[3], r[4]) for r in reloc] == [(1, 2, 7001, 7002), (3, None, 7003, 7009)]
    gaps = rows_of(bikes.bike_idle_gaps(df))
    # Pairs: (1,2) gap -5, (2,3) gap 4 days less 20 min, (3,None) gap -30.
    assert gaps == [(1, 3, 2, (dt.datetime(2024, 1, 5, 10) - dt.datetime(2024, 1, 2, 0, 20)).days * 1440 + 580)]
