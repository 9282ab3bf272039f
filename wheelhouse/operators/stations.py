"""Station analytics: departures, flows, balances, origin-destination counts,
rankings and the station dimension built from the names seen in trips.

Station 7076-like hot spots are handled by aggregating before any window:
windows run over per-(station, day) or per-(station, hour) rows, and the
name history is built chunk by chunk (see ``sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelhouse.functions.spaces import stripped
from wheelhouse.operators.clean import CLEAN_RIDES_SQL
from wheelhouse.session import shared_root
from wheelhouse.schemas import ANNUAL, CASUAL


def _is(label: str) -> F.Column:
    return F.count(F.when(F.col("User_Type") == label, True))


def station_daily_departures(rides: DataFrame) -> DataFrame:
    return (
        rides.filter(F.col("Start_Date").isNotNull())
        .groupBy(F.col("Start_Station_Id").alias("station_id"), F.col("Start_Date").alias("date"))
        .agg(F.count(F.lit(1)).alias("departures"), _is(CASUAL).alias("casual"), _is(ANNUAL).alias("annual"))
    )


def station_daily_net_flow(rides: DataFrame) -> DataFrame:
    """Departures and arrivals per station and day, and arrivals minus departures.

    Every trip gives its two ends as (station, date, dep, arr) rows, aggregated
    by a single ``groupBy``: one scan, one shuffle and no outer join.
    """

    def end(station: str, date: F.Column, dep: int, arr: int) -> F.Column:
        return F.struct(F.col(station).alias("station_id"), date.alias("date"), F.lit(dep).alias("dep"), F.lit(arr).alias("arr"))

    out = F.when(F.col("Start_Date").isNotNull(), end("Start_Station_Id", F.col("Start_Date"), 1, 0))
    arrived = F.col("End_Station_Id").isNotNull() & F.col("End_Time").isNotNull()
    back = F.when(arrived, end("End_Station_Id", F.to_date("End_Time"), 0, 1))
    ends = rides.select(F.explode(F.array_compact(F.array(out, back))).alias("end")).select("end.*")
    flows = ends.groupBy("station_id", "date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_running_balance(net_flow: DataFrame) -> DataFrame:
    """Cumulative net flow per station over its dates (one row per station-day)."""
    w = Window.partitionBy("station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return net_flow.select("station_id", "date", "net", F.sum("net").over(w).alias("balance"))


def station_rebalancing_needs(rides: DataFrame) -> DataFrame:
    """Per station and hour of day: bikes taken and returned, the mean net
    change and running balance of a day, and the stock needed at midnight so
    that the station does not run empty on a typical day.

    Trips are counted per (station, hour) first, so a station's 24 rows are
    built from at most 24 counts.
    """

    def end(station: str, time: str, taken: int) -> F.Column:
        known = F.col(station).isNotNull() & F.col(time).isNotNull()
        return F.when(
            known,
            F.struct(F.col(station).alias("station_id"), F.hour(time).alias("hour"), F.lit(taken).alias("taken"), F.lit(1 - taken).alias("returned")),
        )

    both = F.array_compact(F.array(end("Start_Station_Id", "Start_Time", 1), end("End_Station_Id", "End_Time", 0)))
    used = rides.select(F.explode(both).alias("e")).groupBy("e.station_id", "e.hour").agg(
        F.sum("e.taken").alias("taken"), F.sum("e.returned").alias("returned")
    )
    counts = used.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("taken", "returned")))).alias("by_hour")
    )
    hours = counts.select("station_id", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hourly = hours.select(
        "station_id",
        "hour",
        *[F.coalesce(F.try_element_at("by_hour", F.col("hour"))[c], F.lit(0)).cast("bigint").alias(c) for c in ("taken", "returned")],
    )
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    days = rides.agg(F.countDistinct("Start_Date").alias("days"))
    return (
        hourly.withColumn("net", F.col("returned") - F.col("taken"))
        .withColumn("balance", F.sum("net").over(so_far))
        .withColumn("needed", F.greatest(F.lit(0), -F.min("balance").over(station)))
        .withColumn("days", days.scalar())
        .select(
            "station_id",
            "hour",
            "taken",
            "returned",
            F.try_divide("net", "days").alias("mean_net"),
            F.try_divide("balance", "days").alias("mean_balance"),
            F.try_divide("needed", "days").alias("needed_at_midnight"),
        )
    )


def od_pair_counts(rides: DataFrame) -> DataFrame:
    return (
        rides.filter(F.col("End_Station_Id").isNotNull())
        .groupBy(F.col("Start_Station_Id").alias("start_station_id"), F.col("End_Station_Id").alias("end_station_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("Trip_Duration").alias("mean_duration"),
            _is(CASUAL).alias("casual_trips"),
        )
    )


def top_start_stations_monthly(rides: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest start stations of each month, ties to the smaller id."""
    counts = (
        rides.filter(F.col("Start_Date").isNotNull())
        .groupBy(F.date_format("Start_Date", "yyyy-MM").alias("month"), F.col("Start_Station_Id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    w = Window.partitionBy("month").orderBy(F.col("departures").desc(), F.col("station_id").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        "month", "rank", "station_id", "departures"
    )


def round_trips_by_station(rides: DataFrame) -> DataFrame:
    return (
        rides.groupBy(F.col("Start_Station_Id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.count(F.when(F.col("End_Station_Id") == F.col("Start_Station_Id"), True)).alias("round_trips"),
        )
        .withColumn("share", F.col("round_trips") / F.col("departures"))
    )


def casual_share_by_station(rides: DataFrame) -> DataFrame:
    counts = rides.groupBy(F.col("Start_Station_Id").alias("station_id")).agg(
        _is(CASUAL).alias("casual"), _is(ANNUAL).alias("annual")
    )
    total = F.col("casual") + F.col("annual")
    return counts.withColumn("share", F.when(total > 0, F.col("casual") / total))


def station_peak_hour(rides: DataFrame) -> DataFrame:
    """Busiest wall-clock hour per start station, ties to the earliest hour."""
    hourly = (
        rides.filter(F.col("Start_Time").isNotNull())
        .groupBy(F.col("Start_Station_Id").alias("station_id"), F.hour("Start_Time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return hourly.groupBy("station_id").agg(best.alias("b"), F.sum("n").alias("departures")).select(
        "station_id",
        (-F.col("b.neg_hour")).alias("peak_hour"),
        F.col("b.n").alias("peak_departures"),
        "departures",
    )


def station_sightings(rides: DataFrame) -> DataFrame:
    """Every (station id, time, trimmed name) seen at a trip's start or end.

    Both ends of a trip come from one scan: each row yields an array of its
    two sightings, which is exploded.
    """
    ends = F.array(
        F.struct(
            F.col("Start_Station_Id").alias("station_id"),
            F.col("Start_Time").alias("seen_at"),
            F.col("Start_Station_Name").alias("raw"),
        ),
        F.struct(
            F.col("End_Station_Id").alias("station_id"),
            F.col("End_Time").alias("seen_at"),
            F.col("End_Station_Name").alias("raw"),
        ),
    )
    seen = rides.select(F.explode(ends).alias("s")).select("s.station_id", "s.seen_at", "s.raw")
    return seen.filter(F.col("station_id").isNotNull() & F.col("seen_at").isNotNull() & F.col("raw").isNotNull()).select(
        "station_id", "seen_at", stripped(F.col("raw")).alias("name")
    )


def station_names_latest(rides: DataFrame) -> DataFrame:
    """The latest name per station id, ties to the greatest name."""
    latest = station_sightings(rides).groupBy("station_id").agg(F.max(F.struct("seen_at", "name")).alias("s"))
    return latest.select("station_id", F.col("s.name").alias("name"), F.col("s.seen_at").alias("last_seen"))


def station_name_history(rides: DataFrame) -> DataFrame:
    """One version per run of sightings in which a station kept the same name
    (compared trimmed and case-blind), with its most frequent spelling.

    Sightings are ordered per station by time, then compared name.  The
    versions are numbered chunk by chunk: one window pass per (station, day)
    finds the name changes inside the day, the day's first and last names
    and its number of changes; a table of one row per station-day then adds
    the change at each day boundary and the count of versions before it.
    """
    seen = station_sightings(rides).withColumn("cname", F.lower("name"))
    spark = rides.sparkSession
    shared_root(spark)
    spelled = seen.groupBy("station_id", "seen_at", "cname", "name").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    points = spelled.groupBy("station_id", "seen_at", "cname").agg(F.sum("c").alias("c")).withColumn("day", F.to_date("seen_at"))

    # Inside each (station, day): changes, the running count of changes,
    # and the day's first and last names.  Rows are unique per
    # (station, seen_at, cname), so the order is total.
    ordered = Window.partitionBy("station_id", "day").orderBy("seen_at", "cname")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    changed = F.coalesce((F.lag("cname").over(ordered) != F.col("cname")).cast("int"), F.lit(0))
    local = (
        points.withColumn("change", changed)
        .withColumn("run", F.sum("change").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("day_changes", F.sum("change").over(whole))
        .withColumn("day_first", F.first("cname").over(whole))
        .withColumn("day_last", F.last("cname").over(whole))
        .checkpoint(eager=True)
    )

    # One row per station-day: a new version starts at the day's first
    # sighting unless the previous day ended with the same name.
    days = local.select("station_id", "day", "day_changes", "day_first", "day_last").distinct()
    by_day = Window.partitionBy("station_id").orderBy("day")
    opens = F.when(F.lag("day_last").over(by_day) == F.col("day_first"), 0).otherwise(1)
    offsets = (
        days.withColumn("opens", opens)
        .withColumn("upto", F.sum(F.col("opens") + F.col("day_changes")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .select("station_id", "day", (F.col("upto") - F.col("day_changes")).alias("first_version"))
    )
    keyed = local.join(offsets, ["station_id", "day"]).select(
        "station_id", "seen_at", "cname", "c", (F.col("first_version") + F.col("run")).alias("version")
    )
    spans = keyed.groupBy("station_id", "version").agg(F.min("seen_at").alias("valid_from"), F.sum("c").alias("sightings"))
    names = (
        spelled.join(keyed.select("station_id", "seen_at", "cname", "version"), ["station_id", "seen_at", "cname"])
        .groupBy("station_id", "version", "name")
        .agg(F.sum("c").alias("c"))
        .groupBy("station_id", "version")
        .agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col("name").alias("name"))).alias("s"))
    )
    w = Window.partitionBy("station_id").orderBy("version")
    return spans.join(names, ["station_id", "version"]).select(
        "station_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.col("s.name").alias("name"),
        "sightings",
    )


_R = f"WITH r AS ({CLEAN_RIDES_SQL})"

STATION_DAILY_DEPARTURES_SQL = f"""{_R}
SELECT Start_Station_Id AS station_id, Start_Date AS date, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(CASE WHEN User_Type = '{CASUAL}' THEN 1 END) AS BIGINT) AS casual,
       CAST(count(CASE WHEN User_Type = '{ANNUAL}' THEN 1 END) AS BIGINT) AS annual
FROM r WHERE Start_Date IS NOT NULL GROUP BY 1, 2
"""

_NET_FLOW = f"""
f AS (SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
      FROM (SELECT Start_Station_Id AS station_id, Start_Date AS date, 1 AS dep, 0 AS arr FROM r WHERE Start_Date IS NOT NULL
            UNION ALL
            SELECT End_Station_Id, CAST(End_Time AS DATE), 0, 1 FROM r WHERE End_Station_Id IS NOT NULL AND End_Time IS NOT NULL)
      GROUP BY 1, 2)"""

STATION_DAILY_NET_FLOW_SQL = f"""{_R},{_NET_FLOW}
SELECT station_id, date, departures, arrivals, arrivals - departures AS net FROM f
"""

STATION_RUNNING_BALANCE_SQL = f"""{_R},{_NET_FLOW}
SELECT station_id, date, arrivals - departures AS net,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY date) AS BIGINT) AS balance
FROM f
"""

OD_PAIR_COUNTS_SQL = f"""{_R}
SELECT Start_Station_Id AS start_station_id, End_Station_Id AS end_station_id, CAST(count(*) AS BIGINT) AS trips,
       avg(Trip_Duration) AS mean_duration,
       CAST(count(CASE WHEN User_Type = '{CASUAL}' THEN 1 END) AS BIGINT) AS casual_trips
FROM r WHERE End_Station_Id IS NOT NULL GROUP BY 1, 2
"""

TOP_START_STATIONS_MONTHLY_SQL = f"""{_R},
c AS (SELECT strftime(Start_Date, '%Y-%m') AS month, Start_Station_Id AS station_id, CAST(count(*) AS BIGINT) AS departures
      FROM r WHERE Start_Date IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY departures DESC, station_id ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT month, rank, station_id, departures FROM k WHERE rank <= 10
"""

ROUND_TRIPS_BY_STATION_SQL = f"""{_R}
SELECT Start_Station_Id AS station_id, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(CASE WHEN End_Station_Id = Start_Station_Id THEN 1 END) AS BIGINT) AS round_trips,
       count(CASE WHEN End_Station_Id = Start_Station_Id THEN 1 END) / count(*) AS share
FROM r GROUP BY 1
"""

CASUAL_SHARE_BY_STATION_SQL = f"""{_R},
c AS (SELECT Start_Station_Id AS station_id,
             CAST(count(CASE WHEN User_Type = '{CASUAL}' THEN 1 END) AS BIGINT) AS casual,
             CAST(count(CASE WHEN User_Type = '{ANNUAL}' THEN 1 END) AS BIGINT) AS annual
      FROM r GROUP BY 1)
SELECT *, CASE WHEN casual + annual > 0 THEN casual / (casual + annual) END AS share FROM c
"""

STATION_PEAK_HOUR_SQL = f"""{_R},
h AS (SELECT Start_Station_Id AS station_id, CAST(hour(Start_Time) AS INTEGER) AS hour, count(*) AS n
      FROM r WHERE Start_Time IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, hour) AS rk,
             sum(n) OVER (PARTITION BY station_id) AS total FROM h)
SELECT station_id, hour AS peak_hour, CAST(n AS BIGINT) AS peak_departures, CAST(total AS BIGINT) AS departures
FROM k WHERE rk = 1
"""

_SIGHTINGS = r"""
s AS (SELECT Start_Station_Id AS station_id, Start_Time AS seen_at,
             regexp_replace(Start_Station_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name FROM r
      WHERE Start_Station_Id IS NOT NULL AND Start_Time IS NOT NULL AND Start_Station_Name IS NOT NULL
      UNION ALL
      SELECT End_Station_Id, End_Time, regexp_replace(End_Station_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FROM r
      WHERE End_Station_Id IS NOT NULL AND End_Time IS NOT NULL AND End_Station_Name IS NOT NULL)"""

STATION_NAMES_LATEST_SQL = f"""{_R},{_SIGHTINGS},
k AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY seen_at DESC, name DESC) AS rk FROM s)
SELECT station_id, name, seen_at AS last_seen FROM k WHERE rk = 1
"""

STATION_NAME_HISTORY_SQL = f"""{_R},{_SIGHTINGS},
o AS (SELECT *, lower(name) AS cname FROM s),
l AS (SELECT *, lag(cname) OVER (PARTITION BY station_id ORDER BY seen_at, cname) AS prev FROM o),
v AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> cname THEN 1 ELSE 0 END)
                    OVER (PARTITION BY station_id ORDER BY seen_at, cname ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM l),
sp AS (SELECT station_id, version, min(seen_at) AS valid_from, CAST(count(*) AS BIGINT) AS sightings FROM v GROUP BY 1, 2),
nm AS (SELECT station_id, version, name, count(*) AS c FROM v GROUP BY 1, 2, 3),
best AS (SELECT station_id, version, name FROM
           (SELECT *, row_number() OVER (PARTITION BY station_id, version ORDER BY c DESC, name) AS rk FROM nm) WHERE rk = 1)
SELECT sp.station_id, sp.valid_from, lead(sp.valid_from) OVER (PARTITION BY sp.station_id ORDER BY sp.version) AS valid_to,
       best.name, sp.sightings
FROM sp JOIN best USING (station_id, version)
"""

STATION_REBALANCING_NEEDS_SQL = f"""{_R},
e AS (SELECT Start_Station_Id AS station_id, hour(Start_Time) AS hour, 1 AS taken, 0 AS returned FROM r
      WHERE Start_Station_Id IS NOT NULL AND Start_Time IS NOT NULL
      UNION ALL
      SELECT End_Station_Id, hour(End_Time), 0, 1 FROM r WHERE End_Station_Id IS NOT NULL AND End_Time IS NOT NULL),
h AS (SELECT s.station_id, CAST(hours.h AS INTEGER) AS hour, CAST(coalesce(sum(taken), 0) AS BIGINT) AS taken,
             CAST(coalesce(sum(returned), 0) AS BIGINT) AS returned
      FROM (SELECT DISTINCT station_id FROM e) s CROSS JOIN range(24) hours(h)
      LEFT JOIN e ON e.station_id = s.station_id AND e.hour = hours.h GROUP BY 1, 2),
n AS (SELECT *, (returned - taken) / (SELECT count(DISTINCT Start_Date) FROM r) AS mean_net FROM h),
b AS (SELECT *, sum(mean_net) OVER (PARTITION BY station_id ORDER BY hour) AS mean_balance FROM n)
SELECT *, greatest(0, max(-mean_balance) OVER (PARTITION BY station_id)) AS needed_at_midnight FROM b
"""
