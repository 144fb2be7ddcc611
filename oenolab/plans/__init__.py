"""Table-level jobs: each reads the lab tables from a folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)`` where ``tables_dir`` holds
the tables as ``<name>.parquet``.  Where a job's result can be stated in SQL,
the SQL sits beside it as a constant named for what it computes; the tests
compare the job with that SQL run on DuckDB.
"""
