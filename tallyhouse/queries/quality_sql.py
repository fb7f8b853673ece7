"""DuckDB SQL versions of the data quality checks, run against views named after the input tables."""

from tallyhouse.queries.drift_sql import build_drift_ctes

_TABLES = ("orders_clean", "orders_drifted")
_AMOUNT = "if(isnan(amount), null, amount)"
_NOW = "epoch_us(timestamptz '2026-06-14 12:00:00+00')"
_WEIGHT = "case severity when 'info' then 1 when 'critical' then 3 else 2 end"
_TABLE_SCORE = f"""
round(100 * sum({_WEIGHT} * score) over (partition by table_name) / sum({_WEIGHT}) over (partition by table_name), 4)
    as table_score
"""


def non_null_ratio(expr: str) -> str:
    """Return a SQL aggregate for the fraction of rows where ``expr`` is not null."""
    return f"coalesce(count({expr}) / nullif(count(*), 0), 1)"


def in_range_ratio(expr: str, low: float, high: float | str) -> str:
    """Return a SQL aggregate for the fraction of non-null values between ``low`` and ``high``, inclusive."""
    return f"coalesce(count(*) filter ({expr} between {low} and {high}) / nullif(count({expr}), 0), 1)"


def _freshness_score(latest_ts: str, now_micros: str, sla_hours: int) -> str:
    return f"least(1, greatest(0, 2 - ({now_micros} - epoch_us({latest_ts})) / 3600e6 / {sla_hours}))"


def _schema_match_ratio(table: str, expected_columns: str, expected_count: int) -> str:
    return f"""(select count(*) / {expected_count} from (describe {table})
                where column_name || ' ' || column_type in ({expected_columns}))"""


_COLUMN_NOT_FOUND_MSG = (
    "printf('Column ''%s'' not found in table ''%s''.', column_name, table_name)"
)

_NULL_COUNTS = " union all ".join(
    f"""select '{table}' as table_name, count(*) as n_rows,
               unnest(['id', 'amount', 'quantity', 'status', 'created_at', 'discount']) as column_name,
               count(*) - unnest([count(id), count({_AMOUNT}), count(quantity), count(status), count(created_at), null])
                   as n_missing
        from {table}""" for table in _TABLES
)

NULL_CHECK = f"""
with shares as (select *, n_missing / greatest(n_rows, 1) as share,
                       if(column_name = 'amount', 0, 0.01)::double as threshold from ({_NULL_COUNTS}))
select table_name, column_name, n_rows, n_missing, coalesce(1 - share, 0) as score,
       coalesce(share <= threshold, false) as passed,
       case when n_missing is null then {_COLUMN_NOT_FOUND_MSG}
            when n_rows = 0 then printf('Table ''%s'' is empty; null fraction is 0/0.', table_name)
            else printf('null_fraction=%.4f (%d/%d) threshold=%.4f', share, n_missing, n_rows, threshold) end as detail
from shares
"""

_RANGE_COUNTS = " union all ".join(
    f"""select '{table}' as table_name, '{column}' as column_name, '{low}'::double as low, '{high}'::double as high,
               {threshold}::double as threshold, count(x) as n_values,
               count(*) filter (x between '{low}'::double and '{high}'::double) as n_in_range
        from (select {numeric_expr}::double as x from {table})"""
    for table in _TABLES
    for column, numeric_expr, low, high, threshold in (
        ("amount", _AMOUNT, 0, 10000, 1),
        ("quantity", "quantity", 1, "inf", 0.95),
        (
            "status",
            r"try_cast(regexp_extract(status, '^[\s\pZ]*([-+.\deE]+)[\s\pZ]*$', 1) as double)",
            "-inf",
            10,
            1,
        ),
    )
)

RANGE_CHECK = f"""
with counts as (select *, if(n_values = 0, 1, n_in_range / n_values) as share from ({_RANGE_COUNTS})
                union all by name select unnest({list(_TABLES)}) as table_name, 'discount' as column_name)
select table_name, column_name, n_values, n_in_range, coalesce(share, 0) as score,
       coalesce(share >= threshold, false) as passed,
       case when n_values is null then {_COLUMN_NOT_FOUND_MSG}
            when n_values = 0 then printf('No non-null numeric values in ''%s''; nothing to range-check.', column_name)
            else printf('in_range_fraction=%.4f (%d/%d) bounds=[%s, %s] threshold=%.4f',
                        share, n_in_range, n_values, low::varchar, high::varchar, threshold) end as detail
from counts
"""

FRESHNESS_CHECK = f"""
with newest(table_name, column_name, sla_hours, micros) as (
    select 'orders_clean', 'created_at', 48, epoch_us(max(created_at)) from orders_clean
    union all select 'orders_clean', 'updated_at', 24, null
    union all select 'orders_drifted', 'created_at', unnest([0, 24, 48, 72]), epoch_us(max(created_at))
              from orders_drifted
    union all select 'raw_events', 'event_ts', 24, epoch_us(max(event_ts)) from raw_events)
select table_name, column_name, sla_hours, make_timestamptz(micros) as newest, ({_NOW} - micros) / 3600e6 as age_hours,
       case when age_hours <= sla_hours then 1 when age_hours < 2 * sla_hours then 2 - age_hours / sla_hours
            else 0 end as score,
       coalesce(age_hours <= sla_hours, false) as passed
from newest
"""

CUSTOM_CHECK = f"""
with checks(check_name, column_name, severity, score) as (
    select 'null_check', 'amount', 'warning', {non_null_ratio(_AMOUNT)} from orders_drifted
    union all select 'unique_check', 'id', 'critical', coalesce(count(distinct id) / nullif(count(id), 0), 1)
              from orders_drifted
    union all select 'allowed_values_check', 'status', 'info',
                     coalesce(avg((status in ('pending', 'paid', 'shipped', 'delivered', 'cancelled'))::int), 1)
              from orders_drifted
    union all select 'row_count_check', '', 'warning', least(count(*) / 1000, 1) from orders_drifted
    union all select 'pattern_check', 'status', 'warning', 0)
select * exclude (table_name), score = 1 as passed, {_TABLE_SCORE} from (select *, 'orders' as table_name from checks)
"""

_RAW_ORDER_COLUMNS = (
    "'order_id BIGINT', 'amount DECIMAL(12,2)', 'status VARCHAR', 'currency VARCHAR'"
)

QUALITY_SUITE = f"""
with checks(check_no, check_name, column_name, severity, score) as (
    select 1, 'schema_check', '', 'critical', {_schema_match_ratio("raw_orders", _RAW_ORDER_COLUMNS, 4)}
    union all select 2, 'null_check', 'user_id', 'warning', {non_null_ratio("user_id")} from raw_orders
    union all select 3, 'null_check', 'currency', 'warning', 0
    union all select 4, 'range_check', 'amount', 'info', {in_range_ratio("amount", 0, "amount")} from raw_orders
    union all select 5, 'freshness_check', 'order_ts', 'warning',
                     {_freshness_score("max(order_ts)", "epoch_us(timestamp '2024-04-02 06:00:00')", 24)} from raw_orders
    union all select 6, 'volume_check', '', 'warning', 0)
select * exclude (table_name), score >= if(check_no = 4, 0.95, 1) as passed, {_TABLE_SCORE}
from (select *, 'raw_orders' as table_name from checks)
"""

_ORDER_COLUMNS = "'id BIGINT', 'amount DOUBLE', 'quantity BIGINT', 'status VARCHAR', 'created_at TIMESTAMP WITH TIME ZONE'"
_ORDER_CHECKS = " union all ".join(f"""select '{table}' as table_name, unnest([
            ('schema_check', '', 'critical', {_schema_match_ratio(table, _ORDER_COLUMNS, 5)}),
            ('null_check', 'amount', 'warning', {non_null_ratio(_AMOUNT)}),
            ('range_check', 'amount', 'warning', {in_range_ratio(_AMOUNT, 0, 10000)}),
            ('range_check', 'quantity', 'info', {in_range_ratio("quantity", 1, 10)}),
            ('freshness_check', 'created_at', 'warning', {_freshness_score("max(created_at)", _NOW, 48)}),
            ('drift_check', 'amount', 'warning',
             greatest(0, 1 - coalesce((select psi from drift where g = '{table}'), 0)))], recursive := true)
        from {table}""" for table in _TABLES)
_AMOUNT_DRIFT = build_drift_ctes(
    f"select unnest({list(_TABLES)}), amount from orders_clean",
    " union all ".join(f"select '{table}', amount from {table}" for table in _TABLES),
)

QUALITY_RUN = f"""
with {_AMOUNT_DRIFT}, checks(table_name, check_name, column_name, severity, score) as ({_ORDER_CHECKS})
select * exclude (score), score >= if(check_name = 'drift_check', 0.8, 1) as passed, score, {_TABLE_SCORE} from checks
"""

_MARTS_NOW = "epoch_us(timestamp '2024-04-01 06:00:00')"

MART_QUALITY_SCORES = f"""
with sales as (select * from raw_orders where lower(trim(status, ' ')) = 'completed'),
days as (select date_trunc('day', order_ts) as day, sum(amount) as revenue from sales group by 1),
users as (select (select max(event_ts) from raw_events e where e.user_id = u.user_id) as last_event_ts,
                 (select coalesce(sum(amount), 0) from sales s where s.user_id = u.user_id) as revenue
          from raw_users u),
checks(table_name, check_name, column_name, severity, score) as (
    select 'fct_daily_active_users', 'freshness_check', 'date', 'warning',
           {_freshness_score("date_trunc('day', max(event_ts))", _MARTS_NOW, 24)} from raw_events
    union all select 'fct_revenue_by_day', 'freshness_check', 'date', 'warning',
                     {_freshness_score("max(day)", _MARTS_NOW, 24)} from days
    union all select 'fct_revenue_by_day', 'range_check', 'revenue', 'critical',
                     {in_range_ratio("revenue", 0, "revenue")} from days
    union all select 'dim_users', 'null_check', 'last_event_ts', 'info', {non_null_ratio("last_event_ts")} from users
    union all select 'dim_users', 'range_check', 'lifetime_revenue', 'warning',
                     {in_range_ratio("revenue", 0, 10000)} from users)
select * exclude (severity), score = 1 as passed, {_TABLE_SCORE} from checks
"""

DAILY_QUALITY_BACKFILL = f"""
select midnight::date as as_of, count(created_at) as n_rows,
       coalesce(count({_AMOUNT}) / nullif(n_rows, 0), 1) as null_score, {in_range_ratio(_AMOUNT, 0, 10000)} as range_score,
       {_freshness_score("max(created_at)", "epoch_us(midnight)", 48)} as freshness_score,
       100 * (null_score + range_score + freshness_score) / 3 as table_score
from generate_series(timestamp '2026-05-15', timestamp '2026-06-15', interval 1 day) calendar(midnight)
     left join orders_drifted on epoch_us(created_at) < epoch_us(midnight)
group by midnight
"""

TABLE_SCAN = f"select * from orders_drifted where created_at is null or epoch_us(created_at) <= {_NOW}"

TABLE_REPLACE = " union all ".join(
    f"select '{table}' as table_name, * replace ({_AMOUNT} as amount) from {table}"
    for table in _TABLES
)


def _derived_null_check(table: str, column: str) -> str:
    null_ratio = (
        f"coalesce(avg(({_AMOUNT if column == 'amount' else column} is null)::int), 0)"
    )
    return f"""
    select '{table}', 'null_check', '{column}', null, null, allowed, 1 - found, found <= allowed
    from (select {null_ratio} as allowed from orders_clean), (select {null_ratio} as found from {table})"""


def _derived_range_check(table: str, column: str) -> str:
    numeric_expr = f"nullif({column}::double, 'nan'::double)"
    return f"""
    select '{table}', 'range_check', '{column}', low, high, 1, share, share = 1
    from (select min({numeric_expr}) as low, max({numeric_expr}) as high from orders_clean),
         (select coalesce(avg(({numeric_expr} between low and high)::int), 1) as share from {table})"""


def _derived_checks(table: str) -> str:
    schema_check = f"""
    select '{table}' as table_name, 'schema_check' as check_name, '' as column_name, null::double as min_value,
           null::double as max_value, null::double as threshold, count(found.column_name) / count(*) as score,
           score = 1 as passed
    from (describe orders_clean) expected left join (describe {table}) found
         on found.column_name = expected.column_name and found.column_type = expected.column_type"""
    null_checks = (
        _derived_null_check(table, name)
        for name in ("id", "amount", "quantity", "status", "created_at")
    )
    range_checks = (
        _derived_range_check(table, name) for name in ("amount", "quantity")
    )
    return " union all ".join([schema_check, *null_checks, *range_checks])


SUITE_FROM_BASELINE = " union all ".join(map(_derived_checks, _TABLES))
