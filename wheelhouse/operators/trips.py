"""Trip analytics over the trip fact (the output of ``clean_rides``).

Every measure is an aggregate with map-side partial aggregation, so a hot
station or day never gathers its raw rows in one task; windows, where used,
run over aggregated rows whose number is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelhouse.operators.clean import CLEAN_RIDES_SQL
from wheelhouse.operators.report import fill_calendar, member_count
from wheelhouse.session import shared_root
from wheelhouse.schemas import ANNUAL, CASUAL

MEMBER_TYPES = (CASUAL, ANNUAL)


def monthly_member_trips(rides: DataFrame) -> DataFrame:
    """Per start year and month (NULL group kept): member counts and mean duration."""
    return (
        rides.groupBy(F.year("Start_Date").alias("year"), F.month("Start_Date").alias("month"))
        .agg(
            member_count(CASUAL).alias("casual_trips"),
            member_count(ANNUAL).alias("annual_trips"),
            F.count("Trip_Id").alias("total_trips"),
            F.avg("Trip_Duration").alias("mean_duration"),
        )
    )


def hourly_weekday_profile(rides: DataFrame) -> DataFrame:
    """Trips by ISO weekday (1 = Monday) and hour per member type, with each
    cell's share of that type's trips."""
    counted = rides.filter(F.col("Start_Time").isNotNull() & F.col("User_Type").isin(*MEMBER_TYPES))
    cells = counted.groupBy(
        (F.weekday("Start_Time") + 1).alias("weekday"),
        F.hour("Start_Time").alias("hour"),
        F.col("User_Type").alias("user_type"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    per_type = Window.partitionBy("user_type")
    return cells.withColumn("share", F.col("trips") / F.sum("trips").over(per_type))


def year_over_year_monthly(rides: DataFrame) -> DataFrame:
    """Monthly trips beside the same month of the previous year."""
    monthly = (
        rides.filter(F.col("Start_Date").isNotNull())
        .groupBy(F.year("Start_Date").alias("year"), F.month("Start_Date").alias("month"))
        .agg(F.count("Trip_Id").alias("trips"))
    )
    # The same month of earlier years, in order: the row before is the
    # previous year only when the years are consecutive.
    w = Window.partitionBy("month").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("trips").over(w))
    return monthly.withColumn("prev_year_trips", prev).select(
        "year",
        "month",
        "trips",
        "prev_year_trips",
        F.when(F.col("prev_year_trips") != 0, F.col("trips") / F.col("prev_year_trips") - 1).alias("growth"),
    )


def exact_rank_values(
    hist: DataFrame, group: list[str], value: str, count: str, ranks: dict[str, str], sums: tuple[str, ...] = ()
) -> DataFrame:
    """The k-th smallest value per group from a histogram of (group, value, count).

    ``ranks`` maps output names to SQL expressions of ``n`` (the group size)
    giving the 1-based rank wanted.  The histogram has one row per distinct
    value, so the window below sorts distinct values, never raw rows.  Columns
    in ``sums`` are added up per group on the way.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum(count).over(w)).withColumn("n", F.sum(count).over(Window.partitionBy(*group)))
    aggs = [F.min(F.when(F.col("_cum") >= F.expr(expr), F.col(value))).alias(name) for name, expr in ranks.items()]
    aggs += [F.sum(c).alias(c) for c in sums]
    return cum.groupBy(*group).agg(F.first("n").alias("n"), *aggs)


def duration_stats_exact(rides: DataFrame) -> DataFrame:
    """Exact monthly duration statistics per member type: n, mean, median
    (the ceil(n/2)-th smallest) and p90 (the ceil(0.9 n)-th smallest)."""
    rows = rides.filter(
        F.col("Start_Date").isNotNull() & F.col("Trip_Duration").isNotNull() & F.col("User_Type").isin(*MEMBER_TYPES)
    ).select(
        F.year("Start_Date").alias("year"),
        F.month("Start_Date").alias("month"),
        F.col("User_Type").alias("user_type"),
        F.col("Trip_Duration").alias("d"),
    )
    group = ["year", "month", "user_type"]
    hist = rows.groupBy(*group, "d").agg(F.count(F.lit(1)).alias("c"), F.sum("d").alias("s"))
    stats = exact_rank_values(hist, group, "d", "c", {"median": "(n + 1) div 2", "p90": "(9 * n + 9) div 10"}, ("s",))
    return stats.select(*group, "n", (F.col("s") / F.col("n")).alias("mean_duration"), "median", "p90")


def duration_consistency(rides: DataFrame) -> DataFrame:
    """Per file: checked rows and rows whose duration is a minute or more off
    the recorded end minus start."""
    checked = rides.filter(
        F.col("Trip_Duration").isNotNull() & F.col("Start_Time").isNotNull() & F.col("End_Time").isNotNull()
    )
    elapsed = F.expr("timestampdiff(SECOND, Start_Time, End_Time)")
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.abs(F.col("Trip_Duration") - elapsed) >= 60, True)).alias("mismatched"),
    )


def long_trip_outliers(rides: DataFrame) -> DataFrame:
    """Trips lasting zero seconds, a negative time, or more than a day."""
    d = F.col("Trip_Duration")
    kind = F.when(d == 0, "zero").when(d < 0, "negative").when(d > 86400, "over_day")
    return rides.select(
        F.col("Trip_Id").alias("trip_id"),
        d.alias("duration"),
        F.col("Start_Time").alias("start_time"),
        "source_file",
        kind.alias("kind"),
    ).filter(F.col("kind").isNotNull())


def concurrent_trips_peak(rides: DataFrame) -> DataFrame:
    """Per day, the most trips in progress at one instant and its first instant.

    A trip is in progress on [start, end).  Starts and ends are netted per
    minute (times are whole minutes), so the sweep runs over distinct minutes,
    never over raw trips: each day's sweep starts from the number of trips
    carried over midnight, which is a running sum over one row per day.
    """
    trips = rides.filter(
        F.col("Start_Time").isNotNull() & F.col("End_Time").isNotNull() & (F.col("End_Time") >= F.col("Start_Time"))
    )
    edges = F.array(
        F.struct(F.col("Start_Time").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("End_Time").alias("t"), F.lit(-1).alias("delta")),
    )
    events = trips.select(F.explode(edges).alias("e")).select("e.t", "e.delta")
    # One row per distinct minute, stored once: both the day totals and the
    # sweep read it, so the trips are scanned a single time.
    shared_root(rides.sparkSession)
    minutes = (
        events.groupBy("t").agg(F.sum("delta").alias("delta")).withColumn("date", F.to_date("t")).checkpoint(eager=True)
    )
    daily = minutes.groupBy("date").agg(F.sum("delta").alias("day_delta"))
    # Every calendar day between the first and the last event, so a day
    # covered only by trips running through it still gets its carry.
    calendar = fill_calendar(daily, "date", {"day_delta": F.lit(0).cast("bigint")})
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carry = calendar.select("date", F.coalesce(F.sum("day_delta").over(before), F.lit(0)).alias("carry"))
    within = Window.partitionBy("date").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    at_events = minutes.withColumn("level", F.sum("delta").over(within)).select("date", "t", "level")
    at_midnight = carry.select("date", F.col("date").cast("timestamp_ntz").alias("t"), F.lit(0).cast("bigint").alias("level"))
    candidates = (
        at_events.withColumn("src", F.lit(1))
        .unionByName(at_midnight.withColumn("src", F.lit(0)))
        .join(carry, "date")
        .select("date", "t", "src", (F.col("level") + F.col("carry")).alias("level"))
    )
    # At midnight the level after an event at that minute wins over the carry alone.
    levels = candidates.groupBy("date", "t").agg(F.max(F.struct("src", "level"))["level"].alias("level"))
    best = levels.groupBy("date").agg(F.min(F.struct((-F.col("level")).alias("neg"), F.col("t").alias("t"))).alias("b"))
    return best.select("date", (-F.col("b.neg")).alias("peak"), F.col("b.t").alias("peak_at")).filter(F.col("peak") > 0)


_R = f"WITH r AS ({CLEAN_RIDES_SQL})"

MONTHLY_MEMBER_TRIPS_SQL = f"""{_R}
SELECT CAST(year(Start_Date) AS INTEGER) AS year, CAST(month(Start_Date) AS INTEGER) AS month,
       CAST(count(CASE WHEN User_Type = '{CASUAL}' THEN Trip_Id END) AS BIGINT) AS casual_trips,
       CAST(count(CASE WHEN User_Type = '{ANNUAL}' THEN Trip_Id END) AS BIGINT) AS annual_trips,
       CAST(count(Trip_Id) AS BIGINT) AS total_trips, avg(Trip_Duration) AS mean_duration
FROM r GROUP BY 1, 2
"""

HOURLY_WEEKDAY_PROFILE_SQL = f"""{_R},
c AS (SELECT CAST(isodow(Start_Time) AS INTEGER) AS weekday, CAST(hour(Start_Time) AS INTEGER) AS hour,
             User_Type AS user_type, CAST(count(*) AS BIGINT) AS trips
      FROM r WHERE Start_Time IS NOT NULL AND User_Type IN ('{CASUAL}', '{ANNUAL}') GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY user_type) AS share FROM c
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""{_R},
m AS (SELECT CAST(year(Start_Date) AS INTEGER) AS year, CAST(month(Start_Date) AS INTEGER) AS month,
             CAST(count(Trip_Id) AS BIGINT) AS trips FROM r WHERE Start_Date IS NOT NULL GROUP BY 1, 2)
SELECT m.year, m.month, m.trips, p.trips AS prev_year_trips,
       CASE WHEN p.trips <> 0 THEN m.trips / p.trips - 1 END AS growth
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
"""

DURATION_STATS_EXACT_SQL = f"""{_R},
x AS (SELECT CAST(year(Start_Date) AS INTEGER) AS year, CAST(month(Start_Date) AS INTEGER) AS month,
             User_Type AS user_type, Trip_Duration AS d,
             row_number() OVER (PARTITION BY year(Start_Date), month(Start_Date), User_Type ORDER BY Trip_Duration) AS k,
             count(*) OVER (PARTITION BY year(Start_Date), month(Start_Date), User_Type) AS n
      FROM r WHERE Start_Date IS NOT NULL AND Trip_Duration IS NOT NULL AND User_Type IN ('{CASUAL}', '{ANNUAL}'))
SELECT year, month, user_type, CAST(count(*) AS BIGINT) AS n, avg(d) AS mean_duration,
       min(CASE WHEN k = (n + 1) // 2 THEN d END) AS median,
       min(CASE WHEN k = (9 * n + 9) // 10 THEN d END) AS p90
FROM x GROUP BY 1, 2, 3
"""

DURATION_CONSISTENCY_SQL = f"""{_R}
SELECT source_file, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(CASE WHEN abs(Trip_Duration - date_diff('second', Start_Time, End_Time)) >= 60 THEN 1 END) AS BIGINT) AS mismatched
FROM r WHERE Trip_Duration IS NOT NULL AND Start_Time IS NOT NULL AND End_Time IS NOT NULL
GROUP BY 1
"""

LONG_TRIP_OUTLIERS_SQL = f"""{_R}
SELECT Trip_Id AS trip_id, Trip_Duration AS duration, Start_Time AS start_time, source_file,
       CASE WHEN Trip_Duration = 0 THEN 'zero' WHEN Trip_Duration < 0 THEN 'negative' ELSE 'over_day' END AS kind
FROM r WHERE Trip_Duration = 0 OR Trip_Duration < 0 OR Trip_Duration > 86400
"""

# Brute force: the level after every event minute is the global running sum of
# starts minus ends; each day's candidates are its event minutes and its midnight.
CONCURRENT_TRIPS_PEAK_SQL = f"""{_R},
t AS (SELECT Start_Time, End_Time FROM r WHERE Start_Time IS NOT NULL AND End_Time IS NOT NULL AND End_Time >= Start_Time),
e AS (SELECT ts, sum(delta) AS delta FROM (SELECT Start_Time AS ts, 1 AS delta FROM t UNION ALL SELECT End_Time, -1 FROM t) GROUP BY ts),
lv AS (SELECT ts, sum(delta) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM e),
days AS (SELECT CAST(unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d FROM e),
mid AS (SELECT d, CAST(d AS TIMESTAMP) AS ts,
               coalesce((SELECT level FROM lv WHERE lv.ts <= CAST(d AS TIMESTAMP) ORDER BY lv.ts DESC LIMIT 1), 0) AS level
        FROM days),
cand AS (SELECT CAST(ts AS DATE) AS d, ts, level FROM lv UNION ALL SELECT d, ts, level FROM mid),
best AS (SELECT d, max(level) AS peak FROM cand GROUP BY d)
SELECT best.d AS date, CAST(best.peak AS BIGINT) AS peak, min(cand.ts) AS peak_at
FROM best JOIN cand ON cand.d = best.d AND cand.level = best.peak
WHERE best.peak > 0 GROUP BY best.d, best.peak
"""
