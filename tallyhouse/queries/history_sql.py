"""The quality history reports in DuckDB SQL, over a view named ``check_results``."""

_HISTORY_CTES = """
mended as (
    select * replace (if(score is null or isnan(score), 0, least(1, greatest(0, score))) as score,
                      if(severity in ('info', 'critical'), severity, 'warning') as severity)
    from check_results),
weighted as (select *, case severity when 'info' then 1 when 'warning' then 2 else 3 end as weight from mended),
scores as (select run_id, run_ts, table_name, round(100 * sum(weight * score) / sum(weight), 4) as table_score
           from weighted group by 1, 2, 3),
latest as (select run_id, run_ts from check_results order by run_ts desc, run_id desc limit 1)
"""

NORMALIZE_RESULTS = f"with {_HISTORY_CTES} select * from mended"
LATEST_RUN = f"with {_HISTORY_CTES} select * from latest"
SCORE_TRENDS = f"with {_HISTORY_CTES} select * from scores"
RUN_SCORES = (
    f"with {_HISTORY_CTES} select * from scores semi join latest using (run_id)"
)
APPEND_RESULTS = f"with {_HISTORY_CTES} select * exclude (detail) from mended join scores using (run_id, run_ts, table_name)"

QUALITY_SCORE = f"""
with {_HISTORY_CTES} select run_id, run_ts, round(100 * sum(weight * score) / sum(weight), 4) as score
from weighted group by 1, 2
"""

QUALITY_SCORES_BY_TABLE = f"""
with {_HISTORY_CTES} select table_name, round(100 * sum(weight * score) / sum(weight), 4) as table_score
from weighted group by 1
"""

EXPORT_RECORDS = """
select * replace (
    replace(strftime(make_timestamp(epoch_us(run_ts)), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') as run_ts,
    if(isfinite(score), score, null) as score)
from check_results
"""

RUN_RESULTS = f"""
with {_HISTORY_CTES}
select row_number() over (order by table_name, check_name, result_id) as row_no, *
from check_results semi join latest using (run_id)
"""

FAILING_CHECKS = f"""
with {_HISTORY_CTES}
select result_id, table_name, column_name, check_name, severity, score, detail
from mended semi join latest using (run_id) where not passed
"""

QUALITY_SUMMARY = f"""
with {_HISTORY_CTES}
select run_id, run_ts, count(*) as total_checks, count(*) filter (not passed) as failed_checks,
       count(*) filter (passed) as passed_checks, count(distinct table_name) as n_tables,
       min(table_score) as lowest_score, max(table_score) as highest_score
from mended join scores using (run_id, run_ts, table_name) group by 1, 2
"""

SCORE_TREND_PIVOT = f"""
with {_HISTORY_CTES}
select run_ts, max(table_score) filter (table_name = 'invoices') as invoices,
       max(table_score) filter (table_name = 'payments') as payments,
       max(table_score) filter (table_name = 'shipments') as shipments,
       max(table_score) filter (table_name = 'subscriptions') as subscriptions
from scores where table_name in ('invoices', 'payments', 'shipments', 'subscriptions') group by 1
"""

SCORE_REGRESSIONS = f"""
with {_HISTORY_CTES}
select table_name, run_id, run_ts, table_score, lag(run_id) over runs as previous_run_id,
       lag(table_score) over runs as previous_score
from scores window runs as (partition by table_name order by run_ts, run_id)
qualify previous_score::decimal(7,4) - table_score::decimal(7,4) > 5
"""

FAILURE_STREAKS = """
with outcomes as (select table_name, column_name, check_name, run_ts, run_id, if(bool_and(passed), 'p', 'f') as outcome
                  from check_results group by all),
stories as (select table_name, column_name, check_name, string_agg(outcome, '' order by run_ts, run_id) as story
            from outcomes group by all)
select table_name, column_name, check_name, len(story) as n_runs, len(replace(story, 'p', '')) as n_failed,
       len(regexp_extract_all(story, 'p+|f+')) - 1 as n_flips,
       len(list_max(string_split(story, 'p'))) as longest_streak, len(string_split(story, 'p')[-1]) as current_streak
from stories
"""
