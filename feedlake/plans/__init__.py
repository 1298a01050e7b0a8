"""Predefined queries: functions that take ``(spark, data_dir)`` and return a flat DataFrame.

``data_dir`` contains the tables in ``schemas.TABLES`` as ``<name>.parquet`` and is treated as read-only. Queries that
run a job do so in the scratch directory and return its stored output. ``sql/`` contains the equivalent DuckDB SQL.
"""
