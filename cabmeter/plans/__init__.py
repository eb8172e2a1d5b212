"""Complete jobs over stored tables, each a function of
``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds one Parquet table per name (``taxi_rides.parquet``,
``processed_rides.parquet``, ...).  Jobs that write put their output under
the session's shared checkpoint folder and return what they read back.
Where a job's result can be stated in SQL, the SQL sits beside it as a
constant named for what it computes; the tests run it in DuckDB over the
same tables and compare.
"""
