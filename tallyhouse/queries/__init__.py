"""Built-in reports and jobs over a directory of input tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
scratch directory and return the output read back from it. Each module has a companion ``*_sql`` module
that computes the same results in plain DuckDB SQL, as an independent reference implementation for tests.
"""

from datetime import datetime, timezone

# Default as-of timestamp for reports. It is fixed rather than read from the wall clock
# so that reports are reproducible.
NOW = datetime(2026, 6, 14, 12, tzinfo=timezone.utc)
