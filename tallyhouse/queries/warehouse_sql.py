"""DuckDB SQL equivalents of the warehouse queries, run against views named after the input tables."""

_MODEL_CTES = """
stg_users as (select user_id, signup_date, lower(trim(country, ' ')) as country, lower(trim(plan, ' ')) as plan
              from raw_users),
stg_events as (select event_id, user_id, lower(trim(event_type, ' ')) as event_type, event_ts,
                      event_ts::date as event_date, trim(session_id, ' ') as session_id from raw_events),
stg_orders as (select order_id, user_id, amount, order_ts, order_ts::date as order_date,
                      lower(trim(status, ' ')) as status from raw_orders),
sales as (select * from stg_orders where status = 'completed'),
fct_daily_active_users as (select event_date as date, count(distinct user_id) as dau from stg_events group by 1),
fct_revenue_by_day as (select order_date as date, sum(amount)::decimal(14,2) as revenue, count(*) as n_orders
                       from sales group by 1),
event_rollup as (select user_id, count(*) as n_events, min(event_ts) as first_event_ts, max(event_ts) as last_event_ts
                 from stg_events group by 1),
order_rollup as (select user_id, count(*) filter (status = 'completed') as n_completed_orders,
                        coalesce(sum(amount) filter (status = 'completed'), 0)::decimal(14,2) as lifetime_revenue
                 from stg_orders group by 1),
dim_users as (select u.*, coalesce(n_events, 0) as n_events, first_event_ts, last_event_ts,
                     coalesce(n_completed_orders, 0) as n_completed_orders,
                     coalesce(lifetime_revenue, 0)::decimal(14,2) as lifetime_revenue
              from stg_users u left join event_rollup using (user_id) left join order_rollup using (user_id))
"""

_ACCEPTED_VALUES = {
    "plan": "('free', 'pro', 'enterprise')",
    "event_type": "('page_view', 'click', 'signup', 'purchase')",
    "status": "('placed', 'completed', 'refunded')",
}

STG_USERS = f"with {_MODEL_CTES} select * from stg_users"
STG_EVENTS = f"with {_MODEL_CTES} select * from stg_events"
STG_ORDERS = f"with {_MODEL_CTES} select * from stg_orders"
DAILY_ACTIVE_USERS = f"with {_MODEL_CTES} select * from fct_daily_active_users"
REVENUE_BY_DAY = f"with {_MODEL_CTES} select * from fct_revenue_by_day"
USER_EVENT_ROLLUP = f"with {_MODEL_CTES} select * from event_rollup"
USER_ORDER_ROLLUP = f"with {_MODEL_CTES} select * from order_rollup"
DIM_USERS = f"with {_MODEL_CTES} select * from dim_users"

DAY_KPIS = """
select date '2024-01-11' as date,
       (select count(distinct user_id) from raw_events where event_ts::date = '2024-01-11') as dau,
       coalesce(sum(amount), 0)::decimal(14,2) as revenue, count(*) as n_orders,
       (select count(*) from raw_users) as n_users, (select count(*) from raw_events) as n_events,
       (select count(*) from raw_orders) as n_orders_total
from raw_orders where status = 'completed' and order_ts::date = '2024-01-11'
"""

REVENUE_BY_SEGMENT = f"""
with {_MODEL_CTES}
select plan, country, count(*) as n_users, count(*) filter (n_events > 0) as n_active,
       count(*) filter (n_completed_orders > 0) as n_buyers, sum(n_completed_orders)::bigint as n_completed_orders,
       sum(lifetime_revenue)::decimal(22,2) as revenue, sum(lifetime_revenue)::double / count(*) as revenue_per_user
from dim_users group by 1, 2
"""

MART_RECONCILIATION = f"""
with {_MODEL_CTES},
dimension(measure, total) as (
    select 'events', sum(n_events) from dim_users
    union all select 'completed_orders', sum(n_completed_orders) from dim_users
    union all select 'revenue', sum(lifetime_revenue) from dim_users),
source(measure, user_id, amount) as (
    select 'events', user_id, 1 from stg_events
    union all select 'completed_orders', user_id, 1 from sales
    union all select 'revenue', user_id, amount from sales)
select measure, coalesce(sum(amount), 0)::decimal(22,2) as source_total,
       coalesce(max(total), 0)::decimal(22,2) as dimension_total,
       coalesce(sum(amount) filter (u.user_id is null), 0)::decimal(22,2) as unknown_total,
       count(distinct s.user_id) filter (u.user_id is null) as n_unknown_users,
       source_total = dimension_total as reconciled
from dimension left join source s using (measure) left join raw_users u on s.user_id = u.user_id group by 1
"""

ROLLING_ACTIVE_USERS = """
with days as (select distinct event_ts::date as day, user_id from raw_events),
calendar as (select unnest(generate_series(min(day), max(day), interval 1 day))::date as date from days)
select date, count(distinct user_id) filter (day = date) as dau, count(distinct user_id) filter (day > date - 7) as wau,
       count(distinct user_id) as mau, dau / nullif(mau, 0) as stickiness
from calendar left join days on day between date - 29 and date group by 1
"""

COHORT_RETENTION = """
with users as (select *, date_trunc('week', signup_date)::date as cohort_week,
                      count(*) over (partition by date_trunc('week', signup_date)) as cohort_size from raw_users)
select cohort_week, ((event_ts::date - cohort_week) // 7)::int as week_no, cohort_size,
       count(distinct user_id) as n_active, n_active / cohort_size as retention
from users join raw_events using (user_id) where event_ts::date >= signup_date group by 1, 2, 3
"""

CHECK_NOT_NULL = " union all ".join(
    f"select '{column}' as column_name, * from orders_drifted where {column} is null"
    for column in ("id", "amount", "quantity", "status", "created_at")
)

CHECK_UNIQUE = """
with keys(table_name, column_name, key_value) as (
    select 'raw_events', 'event_id', event_id::varchar from raw_events
    union all select 'stream_events', 'event_id', event_id from stream_events
    union all select 'orders_clean', 'id', id::varchar from orders_clean
    union all select 'orders_drifted', 'id', id::varchar from orders_drifted)
select *, count(*) as n_rows from keys where key_value is not null group by all having count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"with {_MODEL_CTES}" + " union all ".join(
    f"""select '{layer}' as layer, '{column}' as column_name, {column} as bad_value, count(*) as n_rows
        from {prefix}_{entity} where {column} not in {_ACCEPTED_VALUES[column]} group by 3"""
    for layer, prefix in (("raw", "raw"), ("staging", "stg"))
    for entity, column in (
        ("users", "plan"),
        ("events", "event_type"),
        ("orders", "status"),
    )
)

CHECK_ACCEPTED_RANGE = f"""
with {_MODEL_CTES}
select 'stg_orders' as table_name, 'amount' as column_name, order_id::varchar as row_key,
       amount::decimal(14,2) as bad_value from stg_orders where amount < 0
union all select 'fct_revenue_by_day', 'revenue', date::varchar, revenue from fct_revenue_by_day where revenue < 0
"""

CHECK_RELATIONSHIPS = """
select 'raw_events' as table_name, event_id as row_id, user_id from raw_events anti join raw_users using (user_id)
union all select 'raw_orders', order_id, user_id from raw_orders anti join raw_users using (user_id)
"""

EVENTS_BEFORE_SIGNUP = """
select event_id, user_id, event_ts::date as event_date, signup_date, (signup_date - event_ts::date)::int as days_early,
       if(signup_date is null, 'no_user', 'before_signup') as reason
from raw_events left join raw_users using (user_id) where not coalesce(event_ts::date >= signup_date, false)
"""

ASSERT_DAU = f"""
with {_MODEL_CTES}, known(date, expected_dau) as (values (date '2024-01-11', 57::bigint), (date '2024-02-13', 0))
select date, dau as actual_dau, expected_dau from known left join fct_daily_active_users using (date)
where dau is distinct from expected_dau
"""

ASSERT_REVENUE = f"""
with {_MODEL_CTES},
known(date, expected_revenue, expected_n_orders) as (
    values (date '2024-01-11', 1175.29::decimal(14,2), 35::bigint), (date '2024-02-20', 0, 0))
select date, revenue as actual_revenue, expected_revenue, n_orders as actual_n_orders, expected_n_orders
from known left join fct_revenue_by_day using (date)
where revenue is null or abs(revenue - expected_revenue) > 0.01 or n_orders != expected_n_orders
"""

_TESTED_COLUMNS = {
    ("raw", "raw_users"): "user_id signup_date country plan",
    ("raw", "raw_events"): "event_id user_id event_type event_ts session_id",
    ("raw", "raw_orders"): "order_id user_id amount order_ts status",
    ("staging", "stg_users"): "user_id signup_date country plan",
    (
        "staging",
        "stg_events",
    ): "event_id user_id event_type event_ts event_date session_id",
    ("staging", "stg_orders"): "order_id user_id amount order_ts order_date status",
    ("marts", "fct_daily_active_users"): "date dau",
    ("marts", "fct_revenue_by_day"): "date revenue n_orders",
    ("marts", "dim_users"): "user_id plan n_events n_completed_orders lifetime_revenue",
}


def _column_tests(table: str, column: str, is_key: bool) -> dict[str, str]:
    tests = {"not_null": f"where {column} is null"}
    if is_key:
        tests["unique"] = (
            f"where {column} is not null group by {column} having count(*) > 1"
        )
    if column in _ACCEPTED_VALUES:
        tests["accepted_values"] = (
            f"where {column} not in {_ACCEPTED_VALUES[column]} group by {column}"
        )
    if column == "user_id" and table in ("stg_events", "stg_orders", "dim_users"):
        tests["relationships"] = "anti join stg_users using (user_id)"
    if column in ("dau", "revenue", "n_orders"):
        tests["accepted_range"] = f"where {column} < 0"
    return tests


_FAILURE_COUNTS = "\nunion all ".join(
    f"select '{layer}', '{table}', '{column}', '{test_name}', count(*) from (select 1 from {table} {violation_clause})"
    for (layer, table), columns in _TESTED_COLUMNS.items()
    for position, column in enumerate(columns.split())
    for test_name, violation_clause in _column_tests(
        table, column, position == 0
    ).items()
)

WAREHOUSE_REFRESH = f"""
with {_MODEL_CTES}, tests(layer, table_name, column_name, test_name, failures) as ({_FAILURE_COUNTS})
select *, failures = 0 as passed, max(failures) over () = 0 as published from tests
"""

QUARANTINED_REFRESH = f"""
with {_MODEL_CTES},
users as (select * from stg_users where plan in {_ACCEPTED_VALUES["plan"]}),
event_days as (
    select event_date as date, count(distinct user_id) filter (kept) as dau, count(*) filter (not kept) as aside
    from (select *, coalesce(event_type in {_ACCEPTED_VALUES["event_type"]} and event_date >= signup_date, false) as kept
          from stg_events left join users using (user_id)) group by 1),
order_days as (
    select order_date as date, sum(amount) filter (kept and status = 'completed') as revenue,
           count(*) filter (kept and status = 'completed') as n_orders, count(*) filter (not kept) as aside
    from (select *, status in {_ACCEPTED_VALUES["status"]} and amount >= 0 and signup_date is not null as kept
          from stg_orders left join users using (user_id)) group by 1)
select date, coalesce(dau, 0) as dau, coalesce(revenue, 0)::decimal(14,2) as revenue, coalesce(n_orders, 0) as n_orders,
       coalesce(e.aside, 0) as events_set_aside, coalesce(o.aside, 0) as orders_set_aside
from event_days e full join order_days o using (date)
"""

MATERIALIZE_LAYERS = f"""
with {_MODEL_CTES}, relations(schema_name, relation, kind, n_rows, count_total, money_total) as (
    select 'staging', 'stg_users', 'view', count(*), null, null from stg_users
    union all select 'staging', 'stg_events', 'view', count(*), null, null from stg_events
    union all select 'staging', 'stg_orders', 'view', count(*), null, coalesce(sum(amount), 0) from stg_orders
    union all select 'marts', 'fct_daily_active_users', 'table', count(*), coalesce(sum(dau), 0), null
              from fct_daily_active_users
    union all select 'marts', 'fct_revenue_by_day', 'table', count(*), coalesce(sum(n_orders), 0),
                     coalesce(sum(revenue), 0) from fct_revenue_by_day
    union all select 'marts', 'dim_users', 'table', count(*), coalesce(sum(n_events), 0),
                     coalesce(sum(lifetime_revenue), 0) from dim_users)
select * replace (count_total::bigint as count_total, money_total::decimal(22,2) as money_total) from relations
"""


def _is_valid_id(field_index: int) -> str:
    return f"regexp_full_match(f[{field_index}], '[0-9]+') and try_cast(f[{field_index}] as bigint) is not null"


def _is_valid_time(field_index: int, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    return f"strftime(try_strptime(f[{field_index}], '{time_format}'), '{time_format}') = f[{field_index}] and f[{field_index}] >= '0001'"


_PARSED_LINES_CTE = rf"""
lines as (
    select *, coalesce(not list_contains(f, '') and {_is_valid_id(1)} and case target_table
        when 'raw_users' then len(f) = 4 and {_is_valid_time(2, "%Y-%m-%d")}
        when 'raw_events' then len(f) = 5 and {_is_valid_id(2)} and {_is_valid_time(4)}
        when 'raw_orders' then len(f) = 5 and {_is_valid_id(2)} and {_is_valid_time(4)}
                               and regexp_full_match(f[3], '-?[0-9]{{1,10}}(\.[0-9]{{1,2}})?')
        end, false) as good
    from (select *, string_split(csv_line, ',') as f from landing_lines))
"""

RAW_LOAD = f"""
with {_PARSED_LINES_CTE},
keyed as (select *, if(good, try_cast(f[1] as bigint), null) as id from lines),
parts as (
    select delivery_no, target_table, count(*) as n_lines, count(*) filter (not good) as n_bad,
           count(distinct id) filter (copies > 1) as n_repeated_keys,
           sum(try_cast(f[3] as decimal(12,2))) filter (good and target_table = 'raw_orders') as amount_total
    from (select *, count(*) over (partition by delivery_no, target_table, id) as copies from keyed) group by 1, 2),
judged as (select *, sum(n_bad + n_repeated_keys) over (partition by delivery_no) = 0 as accepted from parts)
select * replace (amount_total::decimal(22,2) as amount_total),
       if(delivery_no = (select max(delivery_no) from judged where accepted), n_lines, 0) as n_stored
from judged
"""

LOAD_AND_REFRESH = f"""
with loaded as materialized (
    select target_table, string_split(csv_line, ',') as f from landing_lines
    where delivery_no in (select delivery_no from ({RAW_LOAD}) where n_stored > 0)),
raw_users(user_id, signup_date, country, plan) as (
    select try_cast(f[1] as bigint), try_cast(f[2] as date), f[3], f[4] from loaded where target_table = 'raw_users'),
raw_events(event_id, user_id, event_type, event_ts, session_id) as (
    select try_cast(f[1] as bigint), try_cast(f[2] as bigint), f[3], try_cast(f[4] as timestamp), f[5]
    from loaded where target_table = 'raw_events'),
raw_orders(order_id, user_id, amount, order_ts, status) as (
    select try_cast(f[1] as bigint), try_cast(f[2] as bigint), try_cast(f[3] as decimal(12,2)),
           try_cast(f[4] as timestamp), f[5]
    from loaded where target_table = 'raw_orders')
select * from ({WAREHOUSE_REFRESH})
"""

LANDING_ORDERS_MERGE = f"""
with {_PARSED_LINES_CTE},
typed as (select try_cast(f[1] as bigint) as order_id, * from lines where good and target_table = 'raw_orders')
select order_id, f[2]::bigint as user_id, f[3]::decimal(12,2) as amount, f[4]::timestamp as order_ts, f[5] as status,
       min(delivery_no) over (partition by order_id) as first_delivery_no, delivery_no as last_delivery_no
from typed qualify row_number() over (partition by order_id order by delivery_no desc, line_id desc) = 1
"""

ORDER_HISTORY = f"""
with {_PARSED_LINES_CTE},
orders as (select try_cast(f[1] as bigint) as order_id, * from lines where target_table = 'raw_orders'),
seen as (
    select order_id, delivery_no,
           struct_pack(user_id := try_cast(f[2] as bigint), amount := try_cast(f[3] as decimal(12,2)),
                       order_ts := try_cast(f[4] as timestamp), status := f[5]) as content
    from orders where good qualify row_number() over (partition by order_id, delivery_no order by line_id desc) = 1),
expected as (
    select * from (select distinct order_id from seen),
                  (select delivery_no from orders group by delivery_no having bool_and(good))),
turns as (
    select * from seen full join expected using (order_id, delivery_no)
    qualify content is distinct from lag(content) over (partition by order_id order by delivery_no)),
spans as (
    select *, lead(delivery_no) over later as valid_to, lead(content) over later as successor
    from turns window later as (partition by order_id order by delivery_no))
select order_id, unnest(content), delivery_no as valid_from, valid_to,
       case when successor is not null then 'changed' when valid_to is not null then 'removed' end as end_reason
from spans where content is not null
"""

DAILY_FACTS_INCREMENTAL = f"""
with {_MODEL_CTES}
select date, coalesce(a.dau, 0) as dau, coalesce(r.revenue, 0)::decimal(14,2) as revenue,
       coalesce(n_orders, 0) as n_orders, coalesce(r.revenue, 0)::double / a.dau as revenue_per_user
from fct_daily_active_users a full join fct_revenue_by_day r using (date)
"""

DIM_USERS_INCREMENTAL = f"""
with {_MODEL_CTES}
select *, case when signup_date >= '2024-03-01' then 'inserted'
               when last_event_ts >= '2024-03-01'
                    or user_id in (select user_id from sales where order_date >= '2024-03-01') then 'updated'
               else 'unchanged' end as merge_action
from dim_users
"""
