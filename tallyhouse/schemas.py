"""Input table schemas as DDL strings."""

RAW_TABLES = {
    "raw_users": "user_id bigint, signup_date date, country string, plan string",
    "raw_events": (
        "event_id bigint, user_id bigint, event_type string, event_ts timestamp_ntz, session_id string"
    ),
    "raw_orders": (
        "order_id bigint, user_id bigint, amount decimal(12,2), order_ts timestamp_ntz, status string"
    ),
}

MONITORED_ORDERS_SCHEMA = (
    "id bigint, amount double, quantity bigint, status string, created_at timestamp"
)
MONITORED_TABLES = {
    "orders_clean": MONITORED_ORDERS_SCHEMA,
    "orders_drifted": MONITORED_ORDERS_SCHEMA,
}

LANDING_LINES_SCHEMA = (
    "line_id bigint, delivery_no int, target_table string, csv_line string"
)
MESSAGES_SCHEMA = (
    "message_id bigint, msg_key binary, msg_value binary, received_at timestamp"
)
EVENT_FIELDS = "event_id string, user_id string, session_id string, event_type string, event_ts double"
ALERT_RULES_SCHEMA = "metric string, op string, threshold double"

INPUT_TABLES = {
    **RAW_TABLES,
    **MONITORED_TABLES,
    "landing_lines": LANDING_LINES_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "stream_events": f"{EVENT_FIELDS}, received_at timestamp",
    "alert_rules": ALERT_RULES_SCHEMA,
    "metric_writes": (
        "write_id bigint, window_start double, window_end double, metric string, value double, "
        "created_at timestamp"
    ),
    "alert_writes": (
        "attempt_id bigint, ts double, metric string, value double, threshold double, message string, "
        "created_at timestamp"
    ),
    "check_results": (
        "result_id bigint, run_id string, run_ts timestamp, table_name string, column_name string, "
        "check_name string, passed boolean, score double, severity string, detail string"
    ),
}
