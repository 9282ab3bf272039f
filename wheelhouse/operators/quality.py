"""Data-quality views of the raw trip rows: repeats, late deliveries, file
manifests, rider-type label variants and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelhouse.functions import file_year, wall_clock, year_month_in_name

# Validation reasons, in the order they are tested.
REASONS = ("null_trip_id", "bad_start_time", "bad_end_time", "end_before_start", "bad_duration")


def dedup_trips(trips: DataFrame) -> DataFrame:
    """Distinct raw rows over all columns; NULLs compare equal.

    Rows are dealt out first: hardly any repeat within a file, so collecting
    the distinct ones there would only hold the whole file in memory.
    """
    return trips.repartition(*trips.columns).distinct()


def repeated_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids in two or more rows: rows, distinct versions and their files.

    Versions are counted by first collapsing identical rows, which are brought
    together before, as few repeat within a file; the file list per id holds
    distinct names only.
    """
    known = trips.filter(F.col("trip_id").isNotNull()).repartition(*trips.columns)
    versions = known.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("c"))
    return (
        versions.groupBy("trip_id")
        .agg(
            F.sum("c").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("source_file")).alias("files"),
        )
        .filter(F.col("rows") >= 2)
    )


def late_trips(trips: DataFrame) -> DataFrame:
    """Rows whose start month differs from the YYYY-MM written in their file name."""
    start = wall_clock("start_time")
    fm = year_month_in_name("source_file")
    rows = trips.select("source_file", fm.alias("file_month"), F.date_format(start, "yyyy-MM").alias("start_month")).filter(
        F.col("file_month").isNotNull() & F.col("start_month").isNotNull() & (F.col("file_month") != F.col("start_month"))
    )

    def months(c: str) -> F.Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return rows.groupBy("source_file", "file_month", "start_month").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file", "file_month", "start_month", (months("file_month") - months("start_month")).alias("lag_months"), "rows"
    )


def source_file_manifest(trips: DataFrame) -> DataFrame:
    """One summary row per delivered file."""
    start = wall_clock("start_time")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("trip_id").isNull(), True)).alias("null_trip_ids"),
        F.count(F.when(start.isNull(), True)).alias("unparsed_starts"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
    ).withColumn("file_year", file_year("source_file"))


def user_type_census(trips: DataFrame) -> DataFrame:
    """Rows per exact rider-type text, and its share of all rows.

    The share's denominator is a sum over the aggregate (one row per label),
    so the table is scanned once.
    """
    counts = trips.groupBy("user_type").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def validation_reason(trips: DataFrame) -> F.Column:
    """The first failed rule of a raw trip row, NULL when the row is valid."""
    start = wall_clock("start_time")
    end = wall_clock("end_time")
    d = F.col("trip_duration")
    return (
        F.when(F.col("trip_id").isNull(), "null_trip_id")
        .when(start.isNull(), "bad_start_time")
        .when(F.col("end_time").isNotNull() & end.isNull(), "bad_end_time")
        .when(end.isNotNull() & (end < start), "end_before_start")
        .when(d.isNull() | (d < 0), "bad_duration")
    )


def split_valid(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with their ``reason``)."""
    judged = trips.withColumn("reason", validation_reason(trips))
    return judged.filter(F.col("reason").isNull()).drop("reason"), judged.filter(F.col("reason").isNotNull())


def reason_counts(judged: DataFrame) -> DataFrame:
    return judged.groupBy(F.coalesce("reason", F.lit("valid")).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def required_key_check(trips: DataFrame) -> DataFrame:
    """Files holding rows without a trip id, with how many."""
    return trips.filter(F.col("trip_id").isNull()).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


_RAW_TIME = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%m/%d/%Y %H:%M') END"
_START = _RAW_TIME.format(c="start_time")
_END = _RAW_TIME.format(c="end_time")
_YEAR = r"CAST(NULLIF(regexp_extract({c}, '(^|[^\p{{L}}\p{{N}}_])([0-9]{{4}})([^\p{{L}}\p{{N}}_]|$)', 2), '') AS INTEGER)"

def revision_changes(trips: DataFrame, marker: str = "(revised)") -> DataFrame:
    """What the rows of revised files would change: one row per file and column.

    A revised row is matched if another delivery has its trip id, else it is
    new.  ``changed`` counts matched rows whose value no original of the trip
    has, ``filled`` those among them whose originals are all NULL there, and
    ``emptied`` those that are NULL themselves.
    """
    columns = [c for c in trips.columns if c not in ("trip_id", "source_file")]
    revised = F.col("source_file").contains(marker)
    ids = F.col("trip_id").isNotNull()
    wanted = trips.filter(revised & ids).select("trip_id").distinct()
    # Only the distinct values of the trips that were revised are gathered.
    originals = trips.filter(ids & ~revised).join(wanted, "trip_id", "left_semi").groupBy("trip_id").agg(
        *[F.collect_set(c).alias(f"{c}_values") for c in columns], *[F.max(F.col(c).isNull()).alias(f"{c}_missing") for c in columns]
    )
    rows = trips.filter(revised)
    # Rows without an id are new; they skip the join, where they would meet in one task.
    compared = rows.filter(ids).join(originals.withColumn("matched", F.lit(True)), "trip_id", "left")
    compared = compared.unionByName(rows.filter(~ids), allowMissingColumns=True)

    def counts(c: str) -> F.Column:
        value, values, missing = F.col(c), F.col(f"{c}_values"), F.col(f"{c}_missing")
        changed = F.col("matched") & F.when(value.isNull(), ~missing).otherwise(~F.array_contains(values, value))
        return F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(changed).alias("changed"),
            F.count_if(changed & (F.size(values) == 0)).alias("filled"),
            F.count_if(changed & value.isNull()).alias("emptied"),
        )

    files = compared.groupBy("source_file").agg(
        F.count("matched").alias("matched"), F.count_if(F.col("matched").isNull()).alias("new_rows"), F.array(*map(counts, columns)).alias("columns")
    )
    return files.select("source_file", "matched", "new_rows", F.explode("columns").alias("c")).select(
        "source_file", "c.column_name", "matched", "new_rows", "c.changed", "c.filled", "c.emptied"
    )


_REVISED_COLUMNS = [
    "trip_duration", "start_station_id", "start_time", "start_station_name", "end_station_id", "end_time", "end_station_name", "bike_id", "user_type",
]
REVISION_CHANGES_SQL = """WITH r AS (SELECT *, row_number() OVER () AS n FROM trip_records WHERE contains(source_file, '(revised)')),
o AS (SELECT * FROM trip_records WHERE NOT contains(source_file, '(revised)') AND trip_id IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT source_file, '{c}' AS column_name, count(*) FILTER (k > 0) AS matched, count(*) FILTER (k = 0) AS new_rows,
count(*) FILTER (k > 0 AND same = 0) AS changed, count(*) FILTER (k > 0 AND same = 0 AND given = 0) AS filled,
count(*) FILTER (k > 0 AND same = 0 AND v IS NULL) AS emptied
FROM (SELECT r.source_file, r.n, any_value(r.{c}) AS v, count(o.trip_id) AS k, count(o.{c}) AS given,
             count(*) FILTER (o.trip_id IS NOT NULL AND r.{c} IS NOT DISTINCT FROM o.{c}) AS same
      FROM r LEFT JOIN o ON r.trip_id = o.trip_id GROUP BY r.source_file, r.n) GROUP BY source_file"""
    for c in _REVISED_COLUMNS
)

DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"

REPEATED_TRIP_IDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records x WHERE x.trip_id = t.trip_id)) AS BIGINT) AS versions,
       list_sort(list_distinct(list(source_file))) AS files
FROM trip_records t WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) >= 2
"""

LATE_TRIPS_SQL = f"""
WITH x AS (SELECT source_file, NULLIF(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1), '') AS file_month,
                  strftime({_START}, '%Y-%m') AS start_month FROM trip_records)
SELECT source_file, file_month, start_month,
       CAST((CAST(file_month[1:4] AS INTEGER) * 12 + CAST(file_month[6:7] AS INTEGER))
          - (CAST(start_month[1:4] AS INTEGER) * 12 + CAST(start_month[6:7] AS INTEGER)) AS INTEGER) AS lag_months,
       CAST(count(*) AS BIGINT) AS rows
FROM x WHERE file_month IS NOT NULL AND start_month IS NOT NULL AND file_month <> start_month
GROUP BY 1, 2, 3
"""

SOURCE_FILE_MANIFEST_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS null_trip_ids,
       CAST(count(*) FILTER (WHERE ({_START}) IS NULL) AS BIGINT) AS unparsed_starts,
       min({_START}) AS first_start, max({_START}) AS last_start,
       {_YEAR.format(c="source_file")} AS file_year
FROM trip_records GROUP BY source_file
"""

USER_TYPE_CENSUS_SQL = """
SELECT user_type, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM trip_records) AS share
FROM trip_records GROUP BY user_type
"""

TRIP_VALIDATION_SQL = f"""
WITH j AS (SELECT CASE WHEN trip_id IS NULL THEN 'null_trip_id'
                       WHEN ({_START}) IS NULL THEN 'bad_start_time'
                       WHEN end_time IS NOT NULL AND ({_END}) IS NULL THEN 'bad_end_time'
                       WHEN ({_END}) < ({_START}) THEN 'end_before_start'
                       WHEN trip_duration IS NULL OR trip_duration < 0 THEN 'bad_duration'
                       ELSE 'valid' END AS reason FROM trip_records)
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM j GROUP BY reason
"""

REQUIRED_KEY_CHECK_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows FROM trip_records WHERE trip_id IS NULL GROUP BY source_file
"""
