"""Memory that a task takes for its rows, read from Spark's event log."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from wheelhouse.operators import clean, quality
from wheelhouse.plans import loads
from wheelhouse.schemas import TRIP_RECORDS

folder, name = sys.argv[1:]
conf = {
    "spark.ui.enabled": "false", "spark.buffer.pageSize": "1m", "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.checkpoint.dir": f"{folder}/shared",
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/log", "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
values = {f.name: f"CAST(id AS {f.dataType.simpleString()}) AS {f.name}" for f in TRIP_RECORDS}
values["trip_id"] = "id ^ 1 AS trip_id"
values["start_time"] = "concat('01/05/', 2020 + id % 4, ' 08:00') AS start_time"
values["end_time"] = "IF(id % 9 = 0, 'late', NULL) AS end_time"
trips = spark.range(0, 200_000, 1, 1).selectExpr(*values.values())
{
    "dedup": lambda: quality.dedup_trips(trips),
    "repeats": lambda: quality.repeated_trip_ids(trips),
    "validate": lambda: loads.validate_trips(spark, trips, f"{folder}/out"),
    "partition": lambda: loads.partition_rides_fact(clean.clean_rides(trips), f"{folder}/out"),
    "conform": lambda: loads.conform_trips(spark, trips, f"{folder}/out"),
}[name]().write.format("noop").mode("overwrite").save()
spark.stop()
"""


@pytest.mark.parametrize("name", ["dedup", "repeats", "validate", "partition", "conform"])
def test_a_task_does_not_hold_all_rows_it_reads(tmp_folder, name):
    log = Path(tmp_folder, "log")
    log.mkdir()
    subprocess.run([sys.executable, "-c", SCRIPT, tmp_folder, name], check=True, cwd=Path(__file__).parents[1], timeout=300)
    events = [json.loads(line) for file in log.iterdir() for line in file.open()]
    peaks = [e["Task Metrics"]["Peak Execution Memory"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    # The 200,000 rows take over 40 MB in one task.
    assert peaks and max(peaks) < 16e6
