"""Message templates for check details. Dashboards and alert filters match on this text.

Brace placeholders are filled from the check's config, and ``%s`` placeholders from values computed by Spark.
"""

COLUMN_NOT_FOUND_MSG = "Column '{column}' not found in table '{table}'."
UNKNOWN_CHECK_TYPE_MSG = "Unknown check type: {name!r}"

SCHEMA_CHECK_MSG = "{fitting}/{expected} expected columns present & typed"
SCHEMA_MISSING_COLUMNS_MSG = "; missing={columns}"
SCHEMA_MISMATCH_LIST_MSG = "; type_mismatch={columns}"
SCHEMA_MISMATCH_ITEM_MSG = "{column} (expected {expected}, got {actual})"
SCHEMA_NO_COLUMNS_MSG = "No expected columns configured; schema check is a no-op."

NULL_CHECK_MSG = "null_fraction=%s (%s/%s) threshold={threshold:.4f}"
NULL_NO_ROWS_MSG = "Table '{table}' is empty; null fraction is 0/0."

RANGE_CHECK_MSG = (
    "in_range_fraction=%s (%s/%s) bounds=[{low}, {high}] threshold={threshold:.4f}"
)
RANGE_NO_VALUES_MSG = (
    "No non-null numeric values in '{column}'; nothing to range-check."
)

FRESHNESS_CHECK_MSG = "newest=%s now={now} age_hours=%s sla_hours={allowed:.2f}"
FRESHNESS_NO_TIMESTAMPS_MSG = "No parseable timestamps in '{column}'."

DRIFT_CHECK_MSG = "PSI=%s (threshold=%s) KS=%s bins={bins} n_baseline=%s n_current=%s"
DRIFT_NO_VALUES_MSG = "No baseline or no current data; drift check skipped."
