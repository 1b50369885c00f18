"""Named jobs: each reads a folder of tables and returns its result as a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
served defaults, so one function is both the scheduled job and its test hook.
Jobs whose result SQL can state exactly carry that SQL beside them as a
constant (DuckDB dialect, tables registered as views under their names).
"""
