"""Storing intermediate results once, and landing files in the storage area."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wheelhouse.session import run_folder


#: Parquet looks at the size of what it holds after this many rows; by default after 100, which file bodies overrun.
LARGE_VALUES = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"}


#: How many partitions a task writes side by side; 0, Spark's default, sorts the task's rows by partition instead.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def side_by_side(spark: SparkSession, most: int = 20) -> Iterator[None]:
    """Partitioned writes within it keep a file open for each partition of a task.

    So a task need not hold all its rows in memory to sort them.  Only rows of
    partitions beyond the first ``most`` are sorted.  A number that the
    session sets itself stays.
    """
    before = spark.conf.get(OPEN_WRITERS)
    if before == "0":
        spark.conf.set(OPEN_WRITERS, most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def stored(spark: SparkSession, df: DataFrame, purpose: str, path: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet and return it read back.

    Used where a result is expensive or must not be recomputed (fetched
    bodies, unpacked archives): later steps read the stored copy, and the
    lineage is cut, so a lost executor re-reads files instead of re-running
    the fetch or the unpacking.
    """
    target = path or run_folder(spark, purpose)
    df.write.mode("overwrite").options(**options).parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def publish(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Write ``df`` to a new folder under ``root``, then make it the content of the catalogue table ``table``.

    The table changes in one step, after the write is complete.  Earlier
    versions stay where they are.  Returns the version written.
    """
    path = f"{root}/version-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    spark.catalog.refreshTable(table)
    return spark.read.schema(df.schema).parquet(path)


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """The name of a new database of the catalogue, for the tables of one run."""
    name = f"{purpose}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_folder(spark, purpose)}'")
    return name


def write_empty(rows: DataFrame, path: str, column: str, names: list[str], fmt: str = "parquet", **options: str) -> None:
    """Write a file with the columns of ``rows`` and no rows for each of ``names``, as the partition of that name.

    Spark's partitioned writer leaves out values without rows.
    """
    utils = rows.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    nothing = rows.drop(column).limit(0).coalesce(1)
    for name in names:
        nothing.write.mode("overwrite").format(fmt).options(**options).save(f"{path}/{column}={utils.escapePathName(name)}")


def land(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    schema=None,
) -> DataFrame:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only
    the partitions it writes (dynamic overwrite), and return what is stored."""
    spark = df.sparkSession
    with side_by_side(spark):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def land_files(rows: DataFrame, path: str, name: str, fmt: str = "parquet", empty: Sequence[str] = (), **options: str) -> None:
    """Write the rows of every value of column ``name`` as the file ``<path>/<value>``.

    Values in ``empty`` have no rows and get a file without any.

    Values may hold folders, such as ``2024/trips.parquet``; the column itself
    is not written.  The files are written in a folder beside their places and
    moved there once all are complete: a file of the same name is replaced,
    all others stay.  One task writes a file, so each must fit on its disk.
    """
    spark = rows.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    work = hadoop.Path(path, f"_landing-{uuid.uuid4().hex}")
    system = work.getFileSystem(spark._jsc.hadoopConfiguration())
    moves = hadoop.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration())
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    writer = rows.repartition(name).write.format(fmt).options(**options).option("maxRecordsPerFile", "0")
    try:
        writer.partitionBy(name).save(work.toString())
        write_empty(rows, work.toString(), name, empty, fmt, **options)
        for status in system.globStatus(hadoop.Path(work, "*=*/part-*")):
            written = status.getPath()
            target = hadoop.Path(path, unquote(written.getParent().getName().split("=", 1)[1]))
            system.mkdirs(target.getParent())
            moves.rename(system.makeQualified(written), system.makeQualified(target), replace)
    finally:
        system.delete(work, True)
