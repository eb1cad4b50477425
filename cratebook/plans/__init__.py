"""Named queries: functions that take `(spark, data_dir)` and apply the library to the raw tables.

Queries that write output also take an `output_dir`. Where a query can be expressed in SQL, a
matching `_SQL` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
