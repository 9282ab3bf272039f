"""wheelhouse: bike-share trip and weather analytics on Apache Spark.

The package turns a city's published ride files and daily climate files into
typed warehouse tables and reports.  Every transform takes and returns Spark
DataFrames; nothing collects table content to the driver, and nothing runs on
import.  Sub-packages:

* ``functions`` - column expressions (wall-clock time parsing, numeric text,
  file-name rules, HTML link extraction).
* ``sources``   - readers and writers: tables, CSV, archives, landing area,
  staging tables.
* ``operators`` - cleaning, the daily report and the analytics built on it.
* ``plans``     - whole jobs: the transform, the extracts, loads and merges.
* ``streaming`` - Structured Streaming versions of the trip counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
