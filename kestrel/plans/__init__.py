"""Named queries.

Each query is a function ``(spark, base_dir) -> DataFrame`` that reads the
input tables under ``base_dir`` and runs one job.  Where SQL can state the
result exactly, a ``<NAME>_SQL`` constant beside the query gives it over views
named after the tables; the test suite compares the two.
"""
