"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. The
tests compare their results.
"""
