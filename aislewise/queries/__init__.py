"""Predefined analytics queries over a folder of shop tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist tables write
them to a new folder under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL,
the corresponding ``*_sql`` module provides a DuckDB reference query for the tests.
"""

from datetime import datetime

# Default as-of timestamp for reports.
AS_OF = datetime(2025, 7, 1)
