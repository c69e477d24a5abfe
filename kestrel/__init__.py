"""kestrel: analytics jobs for tables and streams, written on Spark DataFrames.

Every job is a function from DataFrames (and plain parameters) to a DataFrame, so
Catalyst sees the whole plan: filters reach the Parquet scan, aggregates run
partial-then-final, and joins are planned with adaptive query execution.

Sub-packages:

* ``sources``   - reading and writing files, catalog tables, JDBC databases,
                  document and wide-column layouts.
* ``functions`` - reusable column expressions (log-line patterns, tokenisers,
                  unit conversions, sample-line parsers).
* ``operators`` - batch jobs: grouped statistics, rankings, item similarity,
                  graph distances, text and log analysis, machine learning.
* ``streaming`` - Structured Streaming jobs: windowed counts, alarms,
                  sessions, per-batch SQL, upserts and online models.
* ``plans``     - the named queries, each binding jobs to the input tables.
"""

__version__ = "0.1.0"
