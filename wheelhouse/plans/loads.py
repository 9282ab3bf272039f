"""Loading the trip fact: validation with quarantine, the staging table,
year-partitioned writes, upserts of revised deliveries and incremental file
loads that survive restarts."""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wheelhouse.functions.timeparse import loose_wall_clock
from wheelhouse.operators.clean import CLEAN_RIDES_SQL, clean_rides
from wheelhouse.operators.quality import reason_counts, validation_reason
from wheelhouse.schemas import ANNUAL, CASUAL, RIDE_FACT_NAMES, STAGING_RIDES, TRIP_RECORDS
from wheelhouse.sources.storage import land, publish, side_by_side, stored


#: Ends the message of the error that a missing value of a required column raises.
MISSING_KEY = "is required"


class LoadError(RuntimeError):
    """A load refused its input; the target is unchanged."""


def validate_trips(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Judge every raw row and write the clean table (``<path>/table=clean``)
    and the quarantine table with each row's reason
    (``<path>/table=quarantine``) in one pass, then count rows per reason
    from what was written.
    """
    judged = trips.withColumn("reason", validation_reason(trips))
    routed = judged.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    with side_by_side(spark):
        routed.write.mode("overwrite").partitionBy("table").parquet(path)
    schema = routed.schema
    stored_rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return reason_counts(stored_rows)


def rider_type(c: str) -> F.Column:
    """The label of a rider type, whatever its case and white space; NULL for other texts."""
    text = F.lower(F.trim(F.regexp_replace(c, r"[\s\p{Z}]", " ")))
    return F.when(text.isin("casual", "casual member"), CASUAL).when(text.isin("member", "annual member"), ANNUAL)


def conform_trips(spark: SparkSession, trips: DataFrame, path: str, marker: str = "(revised)") -> DataFrame:
    """Reconcile all deliveries into one row per trip id at ``<path>/trips``.

    Times and rider types are read in every way the files write them.  Raw
    rows without a trip id or a readable start time go to
    ``<path>/quarantine`` with the reason.  Of a trip's other rows one stays
    whole: from a revised file first, then with the fewest NULLs, then the
    greatest by its columns in order.
    """
    start = loose_wall_clock("start_time")
    reason = F.when(F.col("trip_id").isNull(), "null_trip_id").when(start.isNull(), "bad_start_time")
    trips.withColumn("reason", reason).filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{path}/quarantine")
    cleaned = trips.select(
        *[F.col(raw).alias(name) for raw, name in RIDE_FACT_NAMES.items() if raw != "user_type"],
        rider_type("user_type").alias("User_Type"),
        start.alias("Start_Time"),
        loose_wall_clock("end_time").alias("End_Time"),
        "source_file",
    ).filter(F.col("Trip_Id").isNotNull() & F.col("Start_Time").isNotNull())
    # A trip has few rows, seldom in one file: they are brought together before they are sorted and compared.
    cleaned = cleaned.repartition("Trip_Id")
    row = F.struct(*cleaned.columns)
    filled = sum((F.col(c).isNotNull().cast("int") for c in cleaned.columns), F.lit(0))
    best = F.max(F.struct(F.col("source_file").contains(marker).alias("revised"), filled.alias("filled"), row.alias("row")))
    return stored(spark, cleaned.groupBy("Trip_Id").agg(best.alias("best")).select("best.row.*"), "trips", f"{path}/trips")


def partition_rides_fact(rides: DataFrame, path: str) -> DataFrame:
    """Write the trip fact partitioned by ``Year`` (NULL years in their own
    partition); a rerun replaces only the years it writes.  Returns rows per
    partition as stored."""
    written = land(rides, path, ["Year"], rides.schema)
    return written.groupBy("Year").agg(F.count(F.lit(1)).alias("rows"))


def merge_by_trip_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``Trip_Id``.

    Each target row whose id has a source row is replaced by it (repeated
    target rows stay repeated); source rows matching nothing, or with a NULL
    id, are inserted once.  The source must not repeat a non-NULL id.
    """
    # Rows with a NULL id match nothing; in the join they would all meet in one task.
    known = F.col("Trip_Id").isNotNull()
    newer = source.filter(known).select(F.col("Trip_Id"), F.struct(*target.columns).alias("newer"))
    old = F.struct(*target.columns).alias("old")
    merged = target.filter(known).select("Trip_Id", old).join(newer, "Trip_Id", "left").select(F.coalesce("newer", "old").alias("row")).select("row.*")
    inserted = source.filter(known).join(target.select("Trip_Id"), "Trip_Id", "left_anti").unionByName(source.filter(~known))
    return merged.unionByName(target.filter(~known)).unionByName(inserted.select(*target.columns))


def merge_revisions(spark: SparkSession, rides: DataFrame, table: str, root: str, marker: str = "(revised)") -> DataFrame:
    """Publish the first deliveries as the catalogue table ``table``, then merge
    the revised deliveries into it.

    Every version of the table is written to a folder of its own under
    ``root``, and the table moves to it once it is complete: readers and a run
    that stops part-way always find a whole version.
    """
    revised = F.col("source_file").contains(marker)
    source = rides.filter(revised)
    target = publish(spark, rides.filter(~revised), table, root)
    repeats = source.filter(F.col("Trip_Id").isNotNull()).groupBy("Trip_Id").count().filter(F.col("count") > 1).limit(1).count()
    if repeats:
        raise LoadError("revised deliveries repeat a trip id; the fact table is unchanged")
    return publish(spark, merge_by_trip_id(target, source), table, root)


def staging_frame(trips: DataFrame) -> DataFrame:
    """Raw trips under the staging schema, matched by name ignoring case.

    A NULL trip id stops the write that evaluates it (``raise_error``), so a
    violating row can never be stored.
    """
    by_lower = {c.lower(): c for c in trips.columns}
    cols = []
    for f in STAGING_RIDES.fields:
        c = F.col(by_lower[f.name.lower()]).cast(f.dataType)
        if not f.nullable:
            c = F.coalesce(c, F.raise_error(F.lit(f"{f.name} {MISSING_KEY}")))
        cols.append(c.alias(f.name))
    return trips.select(*cols)


def staging_load(spark: SparkSession, trips: DataFrame, table: str, path: str) -> int:
    """Create the staging table if absent, append ``trips`` to it, all or nothing, and return how many rows that were.

    The rows are checked and counted while they are written.  A row without a
    trip id stops the write, whose files appear only when it ends well, so a
    failed load (``LoadError``) leaves the table as it was.
    """
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=STAGING_RIDES)
    written = Observation()
    try:
        staging_frame(trips).observe(written, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    except PySparkException as problem:
        if MISSING_KEY not in str(problem):
            raise
        raise LoadError("input holds rows without Trip_Id; nothing was loaded") from problem
    spark.catalog.refreshTable(table)
    return written.get["rows"]


def staging_loads(spark: SparkSession, inputs: dict[str, DataFrame], table: str, path: str) -> DataFrame:
    """Load every input in turn and report each: load, failed, loaded_rows and the table's rows after it.

    A failed load does not keep the next from running.
    """
    report = []
    for name, trips in inputs.items():
        try:
            loaded, failed = staging_load(spark, trips, table, path), False
        except LoadError:
            loaded, failed = 0, True
        report.append((name, failed, loaded, spark.table(table).count()))
    return spark.createDataFrame(report, "load string, failed boolean, loaded_rows bigint, table_rows bigint")


def incremental_ingest(spark: SparkSession, inbox: str, table: str, ledger: str) -> DataFrame:
    """Load trip files from ``inbox`` (one folder per ``source_file``) that the
    ``ledger`` does not list as done, append their cleaned rows to the trip
    fact at ``table`` and record them as done.

    Each file's rows land in that file's own partition of the fact, written
    with dynamic overwrite; the ledger is written after.  A run stopped
    between the two rewrites the same partition on restart, so no row is
    added twice and none is lost.
    """
    arrived = spark.read.schema(TRIP_RECORDS).option("basePath", inbox).parquet(inbox)
    try:
        done = {r[0] for r in spark.read.parquet(ledger).select("source_file").distinct().collect()}
    except AnalysisException:
        done = set()
    # File names only (a partition column): the list of deliveries, not their rows.
    present = {r[0] for r in arrived.select("source_file").distinct().collect()}
    todo = sorted(present - done)
    if todo:
        new = arrived.filter(F.col("source_file").isin(todo))
        facts = clean_rides(new)
        written = land(facts, table, ["source_file"], facts.schema)
        added = written.filter(F.col("source_file").isin(todo)).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        added.write.mode("append").parquet(ledger)
    schema = clean_rides(arrived).schema
    return spark.read.schema(schema).option("basePath", table).parquet(table)


STAGING_LOAD_SQL = """WITH c AS (SELECT count(*) AS n, count(trip_id) AS k FROM trip_records)
SELECT 'all' AS load, k < n AS failed, CASE WHEN k < n THEN 0 ELSE n END AS loaded_rows, CASE WHEN k < n THEN 0 ELSE n END AS table_rows FROM c
UNION ALL
SELECT 'with_id', false, k, CASE WHEN k < n THEN k ELSE n + k END FROM c
"""

# DuckDB statements of the partition counts and of the merged fact table.
PARTITION_RIDES_FACT_SQL = f"WITH r AS ({CLEAN_RIDES_SQL}) SELECT Year, CAST(count(*) AS BIGINT) AS rows FROM r GROUP BY Year"

MERGE_RIDES_FACT_SQL = f"""WITH r AS ({CLEAN_RIDES_SQL}),
t AS (SELECT * FROM r WHERE NOT contains(source_file, '(revised)')),
s AS (SELECT * FROM r WHERE contains(source_file, '(revised)')),
k AS (SELECT Trip_Id FROM s WHERE Trip_Id IS NOT NULL)
SELECT * FROM t WHERE Trip_Id IS NULL OR Trip_Id NOT IN (SELECT Trip_Id FROM k)
UNION ALL
SELECT s.* FROM t JOIN s ON t.Trip_Id = s.Trip_Id
UNION ALL
SELECT * FROM s WHERE Trip_Id IS NULL OR Trip_Id NOT IN (SELECT Trip_Id FROM t WHERE Trip_Id IS NOT NULL)
"""

CONFORM_TRIPS_SQL = r"""
WITH c AS (
  SELECT trip_id AS Trip_Id, trip_duration AS Trip_Duration, start_station_id AS Start_Station_Id, start_station_name AS Start_Station_Name,
         end_station_id AS End_Station_Id, end_station_name AS End_Station_Name, bike_id AS Bike_Id,
         CASE WHEN lower(trim(regexp_replace(user_type, '[\s\p{Z}]', ' ', 'g'))) IN ('casual', 'casual member') THEN 'Casual Member'
              WHEN lower(trim(regexp_replace(user_type, '[\s\p{Z}]', ' ', 'g'))) IN ('member', 'annual member') THEN 'Annual Member' END AS User_Type,
         CASE WHEN regexp_full_match(start_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
              THEN coalesce(try_strptime(start_time, '%m/%d/%Y %H:%M'), try_strptime(start_time, '%m/%d/%Y %H:%M:%S')) END AS Start_Time,
         CASE WHEN regexp_full_match(end_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
              THEN coalesce(try_strptime(end_time, '%m/%d/%Y %H:%M'), try_strptime(end_time, '%m/%d/%Y %H:%M:%S')) END AS End_Time,
         source_file
  FROM trip_records),
k AS (SELECT *, row_number() OVER (PARTITION BY Trip_Id ORDER BY contains(source_file, '(revised)') DESC,
        (Trip_Duration IS NULL)::INT + (Start_Station_Id IS NULL)::INT + (Start_Station_Name IS NULL)::INT + (End_Station_Id IS NULL)::INT
        + (End_Station_Name IS NULL)::INT + (Bike_Id IS NULL)::INT + (User_Type IS NULL)::INT + (End_Time IS NULL)::INT,
        Trip_Duration DESC NULLS LAST, Start_Station_Id DESC NULLS LAST, Start_Station_Name DESC NULLS LAST,
        End_Station_Id DESC NULLS LAST, End_Station_Name DESC NULLS LAST, Bike_Id DESC NULLS LAST, User_Type DESC NULLS LAST,
        Start_Time DESC, End_Time DESC NULLS LAST, source_file DESC) AS rk
      FROM c WHERE Trip_Id IS NOT NULL AND Start_Time IS NOT NULL)
SELECT * EXCLUDE (rk) FROM k WHERE rk = 1
"""
