"""DuckDB SQL versions of the batch metric queries, run against views named after the input tables.

Lowercase names are SQL fragments shared with the streaming queries.
"""

usable = """
usable as (select *, floor(event_ts / 60) * 60 as window_start from stream_events
           where event_type is not null and event_ts between -1e10 and 1e10)
"""

decoded = r"""
texts as (select message_id, try(decode(msg_value)) as text from topic_messages),
objects as (select message_id, case when try(json_type(text)) = 'OBJECT' then text::json end as body from texts),
stated as (select *, regexp_replace(body ->> 'event_ts', '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as stated from objects),
parted as (
    select *, unnest(regexp_extract(
        stated,
        '^(\d{4}-?(?:\d\d-?\d\d|W\d\d-?\d|\d{3}))[T ](\d\d):?([0-5]\d)?:?([0-5]\d)?(?:[.,](\d+))?'
            || '(?:Z|([+-])(\d\d):?(\d\d)?)?$',
        ['iso_day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']))
    from stated),
timed as (
    select *, case when regexp_full_match(stated, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   then try_cast(stated as double) end as number,
           replace(iso_day, '-', '') as digits,
           epoch(case when digits like '%W%' then try_strptime(digits, '%GW%V%u')
                      when length(digits) = 7 then try_strptime(digits, '%Y%j') else try_strptime(digits, '%Y%m%d') end)
               + ('0' || hh)::int * 3600 + ('0' || mm)::int * 60 + ('0' || ss)::int
               - (sign || '1')::int * (('0' || zone_hh)::int * 3600 + ('0' || zone_mm)::int * 60)
               + ('0.' || fraction)::double * case '' when mm then 3600 when ss then 60 else 1 end as iso
    from parted),
fields as (
    select message_id, body, stated, number,
           if(json_type(body, 'event_id') = 'VARCHAR', body ->> 'event_id', null) as event_id,
           if(json_type(body, 'user_id') = 'VARCHAR', body ->> 'user_id', null) as user_id,
           if(json_type(body, 'session_id') = 'VARCHAR', body ->> 'session_id', null) as session_id,
           if(json_type(body, 'event_type') = 'VARCHAR', body ->> 'event_type', null) as event_type,
           if(abs(coalesce(number, iso)) <= 1e10, coalesce(number, iso), null) as event_ts
    from timed),
topic_events as (select message_id, event_id, user_id, session_id, event_type, event_ts,
                        floor(event_ts / 60) * 60 as window_start
                 from fields where event_type is not null and event_ts is not null)
"""

conversion = """
coalesce(count(*) filter (event_type = 'purchase') / nullif(count(*) filter (event_type = 'page_view'), 0), 0)
"""

# Detect NaN by string matching, because DuckDB optimizes away an isnan filter based on Parquet statistics.
breached = """
concat(value, threshold) not like '%nan%' and case op when 'gt' then value > threshold
    when 'ge' then value >= threshold when 'lt' then value < threshold when 'le' then value <= threshold end
"""


def select_minute_rates(events_table: str) -> str:
    """Return SQL for the per-minute event rate and conversion rate in wide format."""
    return f"""
    select window_start, count(*)::double as events_per_minute, {conversion} as conversion_rate
    from {events_table} group by window_start
    """


def select_minute_metrics(events_table: str) -> str:
    """Return SQL that unpivots the per-minute rates to one row per minute and metric."""
    return f"""
    select window_start, window_start + 60 as window_end, metric, value
    from ({select_minute_rates(events_table)}) unpivot (value for metric in (events_per_minute, conversion_rate))
    """


_METRICS_CTE = """
metrics as (select window_start, metric, window_end, value, created_at from metric_writes
            qualify row_number() over (partition by window_start, metric order by created_at desc, write_id desc) = 1)
"""

_ALERTS_CTE = """
alerts as (select ts, metric, value, threshold, message, created_at from alert_writes
           qualify row_number() over (partition by ts, metric order by created_at, attempt_id) = 1)
"""

DECODE_EVENTS = f"""
with {decoded}
select message_id,
       case when body is null then 'undecodable' when event_ts is null then 'incomplete' else 'event' end as outcome,
       event_id, user_id, session_id, event_type, event_ts
from objects left join topic_events using (message_id)
"""

NORMALIZE_EVENT_TIME = rf"""
with {decoded},
narrow as (
    select * replace (
        if(number is not null or regexp_matches(stated, '-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d[^,]*$'), event_ts, null)
            as event_ts)
    from fields)
select message_id,
       case when event_ts is null then 'invalid' when number is null then 'iso' else 'epoch' end as time_form,
       make_timestamptz(floor(event_ts)::bigint * 1000000 + round((event_ts - floor(event_ts)) * 1e6)::bigint)
           as event_time,
       floor(event_ts / 60) * 60 as window_start, window_start + 60 as window_end
from narrow where stated is not null
"""

ASSIGN_WINDOWS = f"with {usable} select *, window_start + 60 as window_end from usable"

TUMBLING_COUNTS = f"""
with {usable},
entries as (select window_start, event_type, 1 as n from usable
            union all select window_start, unnest(['page_view', 'session_start', 'add_to_cart', 'purchase']), 0
            from usable)
select window_start, window_start + 60 as window_end, event_type, sum(n)::bigint as n_events,
       (sum(sum(n)) over (partition by window_start))::bigint as total
from entries group by window_start, event_type
"""

EVENTS_PER_MINUTE = f"""
with {usable}, counts as (select floor(event_ts / 300) * 300 as start, count(*) as total from usable group by 1)
select start as window_start, start + 300 as window_end, total, total / 5 as events_per_minute from counts
"""

CONVERSION_RATE = f"""
with {usable}
select window_start, window_start + 60 as window_end, count(*) filter (event_type = 'page_view') as page_view,
       count(*) filter (event_type = 'purchase') as purchase, {conversion} as conversion_rate
from usable group by window_start
"""

WINDOW_METRICS = f"""
with {usable},
wide as (select window_seconds, floor(event_ts / window_seconds) * window_seconds as window_start,
                count(*) / (window_seconds / 60) as events_per_minute, {conversion} as conversion_rate
         from (select event_ts, event_type, unnest([60, 300]) as window_seconds from usable) group by 1, 2)
select window_seconds, window_start, window_start + window_seconds as window_end, metric, value
from wide unpivot (value for metric in (events_per_minute, conversion_rate))
"""

_SEEN_CTE = """
seen as (select *, max(window_start) over (order by floor(epoch_us(received_at) / 5e6)
                                           range between unbounded preceding and 1 preceding) as newest from usable)
"""

RETENTION_COSTS = f"""
with {usable}, {_SEEN_CTE},
tried as (select window_start, newest, unnest([0, 5, 15, 30, 60, 120]) as retention_windows from seen)
select retention_windows, count(*) filter (is_late) as n_dropped, n_dropped / count(*) as dropped_share,
       count(distinct window_start) filter (is_late) as n_short_windows
from (select *, window_start < newest - 60 * retention_windows as is_late from tried) group by 1
"""

LATE_EVENT_AUDIT = f"""
with {usable}, {_SEEN_CTE}
select window_start, count(*) as n_events, count(*) filter (window_start < newest - 1800) as n_late,
       max(received_at) as last_received_at
from seen group by 1
"""

SESSION_FUNNEL = f"""
with {usable},
started as (select session_id, min(event_ts) as started from usable
            where event_type = 'session_start' and session_id is not null group by 1),
viewed as (select session_id, min(event_ts) as viewed from usable join started using (session_id)
           where event_type = 'page_view' and event_ts >= started group by 1),
carted as (select session_id, min(event_ts) as carted from usable join viewed using (session_id)
           where event_type = 'add_to_cart' and event_ts >= viewed group by 1),
bought as (select session_id, min(event_ts) as bought from usable join carted using (session_id)
           where event_type = 'purchase' and event_ts >= carted group by 1)
select floor(started / 3600) * 3600 as hour_start, count(*) as n_started, count(viewed) as n_viewed,
       count(carted) as n_carted, count(bought) as n_purchased
from started left join viewed using (session_id) left join carted using (session_id)
     left join bought using (session_id)
group by 1
"""

UPSERT_METRICS = f"with {_METRICS_CTE} select * from metrics"
INSERT_ALERTS_ONCE = f"with {_ALERTS_CTE} select * from alerts"

METRICS_BACKFILL = f"""
with {usable}, {_METRICS_CTE}
select window_start, metric, coalesce(r.window_end, m.window_end) as window_end, coalesce(r.value, m.value) as value,
       m.value as old_value,
       case when m.value is null then 'inserted' when r.value is null then 'kept' else 'replaced' end as merge_action
from metrics m full join ({select_minute_metrics("usable")}) r using (window_start, metric)
"""

THRESHOLD_ALERTS = f"""
with {_METRICS_CTE}
select window_start, metric, window_end as ts, value, threshold,
       printf('%s=%.4f breached threshold (%s %s)', metric, value,
              case op when 'gt' then '>' when 'ge' then '>=' when 'lt' then '<' else '<=' end,
              threshold::varchar) as message
from metrics join alert_rules using (metric) where {breached}
"""

ALERTER_PASS = f"""
with {_METRICS_CTE}, {_ALERTS_CTE},
breaches as (select window_end as ts, metric, value, threshold from metrics join alert_rules using (metric)
             where window_start >= 1781438400 - 1200 and {breached}
             qualify row_number() over (partition by window_end, metric order by window_start desc) = 1)
select ts, metric, value, threshold, false as is_new from alerts
union all select *, true from breaches anti join alerts using (ts, metric)
"""

ADAPTIVE_METRIC_ALERTS = f"""
with recursive {_METRICS_CTE},
points as materialized (
    select metric, window_start, value, row_number() over (partition by metric order by window_start) as n
    from metrics where isfinite(value)),
steps as (
    select *, null::double as expected, false as is_anomaly, value as level, 0::double as variance
    from points where n = 1
    union all
    select p.*, level, s.n >= 20 and abs(p.value - level) > 3 * sqrt(variance) + 1e-9,
           level + 0.1 * (p.value - level), 0.9 * (variance + 0.1 * (p.value - level) * (p.value - level))
    from steps s join points p on p.metric = s.metric and p.n = s.n + 1)
select metric, window_start, value, expected, is_anomaly from steps
"""

ALERT_OUTCOMES = f"""
with tested as (select *, {breached} as breach from metric_writes join alert_rules using (metric)),
endings as (select metric, bool_or(breach and window_start >= epoch_us(created_at) / 1e6 - 1200) as alerted,
                   last(breach order by created_at, write_id) as lasted from tested group by window_start, metric)
select metric, count(*) filter (alerted and lasted) as n_confirmed, count(*) filter (not lasted) as n_false_alarms,
       count(*) filter (not alerted) as n_missed
from endings where alerted or lasted group by 1
"""

ALERT_EPISODES = f"""
with {_ALERTS_CTE},
marked as (select *, ts - lag(ts) over (partition by metric order by ts) > 60 as opens from alerts),
numbered as (select *, count(*) filter (opens) over (partition by metric order by ts) as episode from marked)
select metric, min(ts) as first_ts, max(ts) as last_ts, count(*) as n_alerts,
       min(value) filter (not isnan(value)) as min_value, max(value) filter (not isnan(value)) as max_value
from numbered group by metric, episode
"""

_NUMBERED_METRICS = f"""
with {_METRICS_CTE}
select row_number() over (order by window_start desc, metric) as row_no, window_start, window_end, metric, value
from metrics
"""

RECENT_METRICS = f"{_NUMBERED_METRICS} where window_start >= 1781438400 - 1200"
NEWEST_METRICS = f"{_NUMBERED_METRICS} qualify row_no <= 500"

NEWEST_ALERTS = f"""
with {_ALERTS_CTE} select row_number() over (order by ts desc, metric) as row_no, * from alerts qualify row_no <= 100
"""

METRIC_SERIES = f"""
with {_METRICS_CTE}
select metric, window_start, row_number() over (partition by metric order by window_start) as point_no,
       strftime(make_timestamp(floor(window_start)::bigint * 1000000), '%H:%M:%S') as time_label, value
from metrics where metric in ('events_per_minute', 'conversion_rate')
"""

LATEST_METRIC_VALUES = f"""
with {_METRICS_CTE}, {_ALERTS_CTE},
names as (select metric from metrics union select unnest(['events_per_minute', 'conversion_rate']) from metrics)
select metric, window_start, coalesce(value, 0) as value, (select count(*) from alerts) as total_alerts
from names left join metrics using (metric)
qualify row_number() over (partition by metric order by window_start desc) = 1
"""

METRIC_GAPS = """
with pairs as (select metric, window_start,
                      lag(window_start) over (partition by metric order by window_start) as earlier
               from metric_writes where isfinite(window_start))
select metric, earlier + 60 as gap_start, window_start as gap_end, ceil((gap_end - gap_start) / 60)::bigint as n_missing
from pairs where window_start - earlier > 60
"""

STREAM_HEALTH = f"""
with {_METRICS_CTE}, {_ALERTS_CTE}
select *, recent_metrics > 0 and n_alerts > 0 as healthy
from (select count(*) as recent_metrics, (select count(*) from alerts) as n_alerts
      from metrics where window_start >= 1781438400 - 1800)
"""
