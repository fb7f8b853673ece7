"""Evaluate threshold rules, raise alerts and group consecutive alerts into incidents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.text import format_fixed_point, plain
from tallyhouse.functions.times import DAY, MINUTE, epoch_seconds, window_start
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.operators.metrics.series import (
    METRIC_KEY,
    deduplicate_metrics,
    filter_by_lookback,
)
from tallyhouse.operators.metrics.windows import CONVERSION_RATE, EVENTS_PER_MINUTE
from tallyhouse.operators.ordered import merge_spans
from tallyhouse.schemas import ALERT_RULES_SCHEMA

# Supported comparison operators and their symbols.
COMPARISONS = {"gt": ">", "ge": ">=", "lt": "<", "le": "<="}
# The rules that apply unless others are configured.
DEFAULT_RULES = {EVENTS_PER_MINUTE: ("gt", 300.0), CONVERSION_RATE: ("lt", 0.02)}
# Placeholders: the metric, its value, and the rule's condition (symbol and threshold).
ALERT_MESSAGE_TEMPLATE = "%s=%s breached threshold (%s)"
LOOKBACK_WINDOWS = 20


class AlertRules:
    """Threshold rules, one per metric, validated on construction."""

    def __init__(self, table: DataFrame):
        is_valid = F.col("op").isin(*COMPARISONS) & F.isnotnull("threshold")
        rule_counts = table.groupBy("metric").agg(
            F.count("*").alias("n"), F.count_if(is_valid).alias("sound")
        )
        invalid_row = rule_counts.where("n > 1 or sound = 0").first()
        if invalid_row:
            raise ValueError(
                f"Metric {invalid_row.metric!r} must have one rule, with a threshold and an op of {list(COMPARISONS)}"
            )
        symbol_cases = " ".join(
            f"when '{op}' then '{symbol}'" for op, symbol in COMPARISONS.items()
        )
        condition = F.concat_ws(
            " ", F.expr(f"case op {symbol_cases} end"), plain(F.col("threshold"))
        ).alias("condition")
        self._table = table.where("not isnan(threshold)").select(
            "metric", "op", "threshold", condition
        )
        self._message = F.format_string(
            ALERT_MESSAGE_TEMPLATE,
            "metric",
            format_fixed_point(F.col("value")),
            "condition",
        )

    @classmethod
    def of(
        cls, spark: SparkSession, rules: Mapping[str, tuple[str, float]] = DEFAULT_RULES
    ) -> AlertRules:
        """Create rules from a ``{metric: (op, threshold)}`` config mapping."""
        return cls(
            create_local_df(
                spark,
                [(metric, *rule) for metric, rule in rules.items()],
                ALERT_RULES_SCHEMA,
            )
        )

    def breaches(self, metrics: DataFrame) -> DataFrame:
        """Return the metric rows that breach their rule, adding ``ts``, ``threshold`` and ``message``.

        NaN values and metrics without a rule never breach. ``ts`` is the window end, falling back to the window start.
        """
        breach_predicate = " or ".join(
            f"op = '{op}' and value {symbol} threshold"
            for op, symbol in COMPARISONS.items()
        )
        time_columns = [
            name for name in ("window_end", "window_start") if name in metrics.columns
        ]
        alert_columns = {
            "ts": F.coalesce(*time_columns, F.lit(0.0)),
            "message": self._message,
        }
        breaching = skew_aware_join(
            metrics.where("not isnan(value)"), self._table, "metric"
        ).where(breach_predicate)
        return breaching.withColumns(alert_columns).drop("op", "condition")


def evaluate_alert_outcomes(
    writes: DataFrame,
    rules: AlertRules,
    lookback_windows: int = LOOKBACK_WINDOWS,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Evaluate alerts on open windows against each window's final value, and count the outcomes per metric.

    A window alerts if any write made within the lookback breaches. The alert is confirmed if the window's last write
    also breaches, and is a false alarm otherwise. A window that ends in breach without an alert counts as missed.
    """
    in_lookback = filter_by_lookback(
        writes, epoch_seconds("created_at"), lookback_windows, window_seconds
    )
    alerted = rules.breaches(in_lookback).selectExpr(
        *METRIC_KEY, "true as alerted", "false as lasted"
    )
    final_breaches = rules.breaches(deduplicate_metrics(writes)).selectExpr(
        *METRIC_KEY, "false as alerted", "true as lasted"
    )
    flags = (F.bool_or(name).alias(name) for name in ("alerted", "lasted"))
    outcomes = alerted.unionByName(final_breaches).groupBy(*METRIC_KEY).agg(*flags)
    return outcomes.groupBy("metric").agg(
        F.expr("count_if(alerted and lasted) as n_confirmed"),
        F.expr("count_if(not lasted) as n_false_alarms"),
        F.expr("count_if(not alerted) as n_missed"),
    )


def group_alert_episodes(alerts: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Group each metric's alerts in consecutive windows into one episode, with its minimum and maximum values.

    Episodes are first merged within each day. Only those at a day boundary, at most two per day, can
    continue into another day, so only those are shuffled to a single task per metric.
    """
    value = nan_to_null("value")
    alert_spans = alerts.select(
        "metric",
        window_start(F.col("ts"), DAY).alias("day"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("n_alerts"),
        value.alias("min_value"),
        value.alias("max_value"),
    )
    agg_exprs = [
        F.sum("n_alerts").alias("n_alerts"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    daily_episodes = merge_spans(
        alert_spans, ["metric", "day"], window_seconds, agg_exprs
    )
    is_inside_day = F.expr(
        f"first_ts - day > {window_seconds} and day + {DAY} - last_ts > {window_seconds}"
    )
    regrouped = daily_episodes.withColumn("day", F.when(is_inside_day, F.col("day")))
    return merge_spans(regrouped, ["metric", "day"], window_seconds, agg_exprs).drop(
        "day"
    )
