"""DuckDB SQL over the input tables for the expected final output of each streaming job."""

from tallyhouse.queries.drift_sql import build_drift_ctes
from tallyhouse.queries.metrics_sql import (
    breached,
    conversion,
    decoded,
    select_minute_metrics,
    select_minute_rates,
    usable,
)
from tallyhouse.queries.quality_sql import non_null_ratio, in_range_ratio

STREAM_SOURCE = "select * from topic_messages"
STREAM_WINDOW_METRICS = f"with {decoded} {select_minute_metrics('topic_events')}"

STREAM_RESUME = f"""
with {usable}
select window_start,
       nullif(count(*) filter (received_at < timestamptz '2026-06-14 11:30:30+00'), 0)::double as rate_at_stop,
       count(*)::double as events_per_minute, {conversion} as conversion_rate
from usable group by 1
"""

STREAM_WINDOW_COUNTS = f"""
with {usable}
select window_start, window_start + 60 as window_end, count(*) as total,
       count(*) filter (event_type = 'page_view') as page_view,
       count(*) filter (event_type = 'session_start') as session_start,
       count(*) filter (event_type = 'add_to_cart') as add_to_cart,
       count(*) filter (event_type = 'purchase') as purchase,
       count(*) filter (event_type not in ('page_view', 'session_start', 'add_to_cart', 'purchase')) as n_other
from usable group by window_start
"""

STREAM_SLIDING_CONVERSION = f"""
with {usable}, covered as (select event_type, window_start - unnest([0, 60, 120, 180, 240]) as start from usable)
select start as window_start, start + 300 as window_end, count(*) / 5 as events_per_minute,
       {conversion} as conversion_rate
from covered group by start
"""

STREAM_DEDUP_METRICS = f"with {usable} {select_minute_rates('(select distinct * exclude (received_at) from usable)')}"

STREAM_SESSIONS = f"""
with {usable},
marked as (select *, event_ts - lag(event_ts) over (partition by session_id order by event_ts) > 1800 as opens
           from usable where session_id is not null),
numbered as (select *, count(*) filter (opens) over (partition by session_id order by event_ts) as visit from marked)
select session_id, min(event_ts) as first_ts, max(event_ts) as last_ts, count(*) as n_events,
       count(*) filter (event_type = 'purchase') as n_purchases
from numbered group by session_id, visit
"""

STREAM_ABANDONED_CARTS = """
with moments as (
    select distinct session_id, event_type, event_ts from stream_events
    where session_id is not null and event_ts between -1e10 and 1e10)
select cart.session_id, cart.event_ts as cart_ts, min(purchase.event_ts) as purchase_ts,
       case when purchase_ts is not null then 'purchased'
            when (select epoch_us(max(received_at)) / 1e6 from stream_events) > cart.event_ts + 1800 then 'abandoned'
            else 'open' end as state
from (from moments where event_type = 'add_to_cart') cart
left join (from moments where event_type = 'purchase') purchase
       on purchase.session_id = cart.session_id and purchase.event_ts between cart.event_ts and cart.event_ts + 1800
group by cart.session_id, cart.event_ts
"""

_RETAINED_CTES = f"""
{usable},
retained as (
    select *, window_start < max(window_start) over () - 1800 as closed from usable
    qualify coalesce(window_start >= max(window_start) over (order by floor(epoch_us(received_at) / 3600e6)
                                                             range between unbounded preceding and 1 preceding) - 1800,
                     true))
"""

STREAM_LATE_DATA = f"""
with {_RETAINED_CTES}
select window_start, count(*)::double as events_per_minute, {conversion} as conversion_rate, closed
from retained group by window_start, closed
"""

STREAM_CLOSED_WINDOW_ALERTS = f"""
with {_RETAINED_CTES}
select window_end as ts, metric, value, threshold
from ({select_minute_metrics("(select * from retained where closed)")}) join alert_rules using (metric) where {breached}
"""

STREAM_ALERTS = f"""
select window_end as ts, metric, value, threshold, created_at as raised_at
from metric_writes join alert_rules using (metric)
where window_start >= epoch_us(created_at) / 1e6 - 1200 and {breached}
qualify row_number() over (partition by window_end, metric order by created_at, write_id) = 1
"""

STREAM_DAILY_ACTIVE_USERS = """
select event_ts::date as date, count(distinct user_id) as dau, count(*) as n_events from raw_events group by 1
"""

STREAM_QUALITY_MONITOR = f"""
with orders as (select * replace (if(isnan(amount), null, amount) as amount) from orders_drifted
                where created_at is not null)
select make_timestamptz(floor(epoch_us(created_at) / 3600e6)::bigint * 3600000000) as hour_start, count(*) as n_rows,
       {non_null_ratio("amount")} as null_score, {in_range_ratio("amount", 0, 10000)} as amount_score,
       {in_range_ratio("quantity", 1, 10)} as quantity_score,
       least(null_score, amount_score, quantity_score) = 1 as passed,
       100 * (2 * null_score + 2 * amount_score + quantity_score) / 5 as quality_score
from orders group by 1
"""

STREAM_DRIFT_MONITOR = f"""
with dated as (select make_timestamp(epoch_us(created_at))::date as day, amount from orders_drifted
               where created_at is not null),
{build_drift_ctes("select unnest((select list(distinct day) from dated)), amount from orders_clean", "from dated")}
select g as date, n_current, psi, psi <= 0.2 as passed from drift where n_current > 0
"""
