"""The drift queries in DuckDB SQL, over views named after the input tables."""


def build_drift_ctes(baseline_sql: str, current_sql: str) -> str:
    """Build the ``cuts``, ``histogram`` and ``drift`` CTEs from two queries that each select a group key and a value."""
    return f"""
    pooled as (
        select * from (select g, x::double as x, true as is_baseline from ({baseline_sql}) b(g, x)
                       union all select g, x::double, false from ({current_sql}) c(g, x))
        where not isnan(x)),
    quantiles as (select g, quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]::double[]) as qs
                  from pooled where is_baseline group by g),
    cuts as (select g, list_sort(list_distinct([round(q, 6) for q in qs]))[2:-2] as cuts from quantiles),
    binned as (select *, len([c for c in cuts if c <= x]) as bin_no from pooled join cuts using (g)),
    histogram as (
        select g, bin_no::int as bin_no, count(*) filter (is_baseline) as n_baseline,
               count(*) filter (not is_baseline) as n_current
        from (select g, unnest(range(len(cuts) + 1)) as bin_no from cuts) left join binned using (g, bin_no)
        group by 1, 2),
    shares as (select g, n_baseline / sum(n_baseline) over (partition by g) as e,
                      n_current / nullif(sum(n_current) over (partition by g), 0) as a from histogram),
    stability as (
        select g, count(*)::int as n_bins,
               sum((greatest(a, 1e-6) - greatest(e, 1e-6)) * ln(greatest(a, 1e-6) / greatest(e, 1e-6)))
                   filter (a is not null) as psi
        from shares group by g),
    ranked as (
        select g, x, (sum(old) over whole)::bigint as n_baseline, (sum(new) over whole)::bigint as n_current,
               sum(old) over upto as b, sum(new) over upto as c
        from (select g, x, count(*) filter (is_baseline) as old, count(*) filter (not is_baseline) as new
              from pooled group by g, x)
        window whole as (partition by g), upto as (partition by g order by x)),
    drift as (
        select g, n_baseline, n_current, coalesce(n_bins, 1) as n_bins, coalesce(psi, 0) as psi,
               if(n_baseline * n_current > 0, abs(b / n_baseline - c / n_current), 0) as ks,
               if(n_baseline * n_current > 0, x, null) as at_value
        from ranked left join stability using (g)
        qualify row_number() over (partition by g order by abs(b * n_current - c * n_baseline) desc, x) = 1)
    """


def _select_measures(table: str) -> str:
    return f"select 'amount', amount from {table} union all select 'quantity', quantity from {table}"


_MEASURE_DRIFT_CTES = build_drift_ctes(
    _select_measures("orders_clean"), _select_measures("orders_drifted")
)
_ALL_MEASURES_JOIN = (
    "(values ('amount'), ('quantity')) measures(g) left join drift using (g)"
)

QUANTILE_BIN_EDGES = f"""
with {_MEASURE_DRIFT_CTES}
select g as column_name, bin_no, cuts[bin_no] as lower_edge, cuts[bin_no + 1] as upper_edge
from histogram join cuts using (g)
"""

DRIFT_HISTOGRAM = f"with {_MEASURE_DRIFT_CTES} select g as column_name, bin_no, n_baseline, n_current from histogram"

PSI = f"""
with {_MEASURE_DRIFT_CTES}
select g as column_name, coalesce(n_bins, 1) as n_bins, coalesce(drift.psi, 0) as psi,
       case when drift.psi >= 0.25 then 'significant' when drift.psi >= 0.1 then 'moderate' else 'stable' end as band
from {_ALL_MEASURES_JOIN}
"""

KS_STATISTIC = f"""
with {_MEASURE_DRIFT_CTES}
select g as column_name, coalesce(n_baseline, 0) as n_baseline, coalesce(n_current, 0) as n_current,
       coalesce(ks, 0) as ks, at_value
from {_ALL_MEASURES_JOIN}
"""

_DRIFT_CHECK_CTES = build_drift_ctes(
    f"select [unnest(['orders_clean', 'orders_drifted']), name], x from ({_select_measures('orders_clean')}) m(name, x)",
    " union all ".join(
        f"select ['{table}', name], x from ({_select_measures(table)}) m(name, x)"
        for table in ("orders_clean", "orders_drifted")
    ),
)

DRIFT_CHECK = f"""
with {_DRIFT_CHECK_CTES},
checks as (select table_name, unnest(['amount', 'quantity', 'discount']) as column_name
           from (values ('orders_clean'), ('orders_drifted')) t(table_name)),
measured as (select table_name, column_name, if(column_name = 'discount', null, coalesce(psi, 0)) as psi,
                    if(column_name = 'discount', null, coalesce(ks, 0)) as ks
             from checks left join drift on g = [table_name, column_name])
select *, greatest(0, 1 - psi) as score, coalesce(psi <= 0.2, false) as passed from measured
"""

_BASELINE_CASES = (
    "unnest(['inline', 'empty_list', 'other_table', 'other_column', 'constant'])"
)
_BASELINE_DRIFT_CTES = build_drift_ctes(
    """select 'inline', unnest([10, 25, 25, 40, 55, 80, 150, 400])::double
       union all select 'empty_list', amount from orders_clean
       union all select 'other_table', amount from raw_orders
       union all select 'other_column', quantity from orders_clean
       union all select 'constant', unnest([50, 50, 50])""",
    f"select {_BASELINE_CASES}, amount from orders_drifted",
)

DRIFT_BASELINE = f"""
with {_BASELINE_DRIFT_CTES}
select g as case_name, coalesce(n_baseline, 0) as n_baseline, coalesce(n_bins, 1) as n_bins, coalesce(psi, 0) as psi
from (select {_BASELINE_CASES} as g) left join drift using (g)
"""

_DRIFT_RESULT_FRAGMENT = "n_baseline, n_current, psi, ks, psi <= 0.2 as passed from drift where n_baseline > 0 and n_current > 0"

DRIFT_BY_SEGMENT = f"""
with {build_drift_ctes("select status, amount from orders_clean", "select status, amount from orders_drifted")}
select g as status, {_DRIFT_RESULT_FRAGMENT} and g is not null
"""

WEEKLY_AMOUNT_DRIFT = f"""
with sales as (select date_trunc('week', order_ts)::date as monday, amount from raw_orders
               where lower(trim(status, ' ')) = 'completed'),
{build_drift_ctes("select monday + 7, amount from sales", "select monday, amount from sales")}
select g as week_start, {_DRIFT_RESULT_FRAGMENT}
"""

CATEGORY_DRIFT = """
with counts as (
    select status, count(*) filter (is_baseline) as n_baseline, count(*) filter (not is_baseline) as n_current
    from (select status, true as is_baseline from orders_clean union all select status, false from orders_drifted)
    where status is not null group by 1),
shares as (select *, greatest(n_baseline / sum(n_baseline) over (), 1e-6) as e,
                  greatest(n_current / sum(n_current) over (), 1e-6) as a,
                  least(sum(n_baseline) over (), sum(n_current) over ()) > 0 as has_both from counts),
terms as (select status, n_baseline, n_current, if(has_both, (a - e) * ln(a / e), 0) as psi_term from shares)
select *, sum(psi_term) over () as psi from terms
"""
