"""Machine learning queries for scoring, forecasting and segmentation."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import prepend_literal_columns, union_tables
from tallyhouse.operators.models import forecast, propensity, segments
from tallyhouse.operators.models.drift_classifier import classify_drift
from tallyhouse.operators.warehouse.marts import dim_users
from tallyhouse.operators.warehouse.staging import stage_raw_tables, stage_events
from tallyhouse.schemas import MONITORED_TABLES
from tallyhouse.sources.tables import read_raw_tables, read_table

log = logging.getLogger(__name__)


def drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each held-out order is to come from the drifted table.

    Orders created on an even second form the training set.
    """
    orders_df = union_tables(
        prepend_literal_columns(read_table(spark, data_dir, name), table_name=name)
        for name in MONITORED_TABLES
    )
    drift_result = classify_drift(
        orders_df,
        is_current=F.col("table_name") == "orders_drifted",
        is_training=F.unix_seconds("created_at") % 2 == 0,
        numbers=["amount", "quantity"],
        labels=["status"],
    )
    log.info("Drift signal, as held-out area under the ROC curve: %s", drift_result.auc)
    return drift_result.scored.drop("created_at")


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 18)
) -> DataFrame:
    """Forecast two weeks of hourly event counts from historical traffic and return them with the actuals."""
    return forecast.forecast_traffic(
        stage_events(read_table(spark, data_dir, "raw_events")), start
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Return each user's predicted probability of a completed order in the next 28 days, with the actual outcome."""
    return propensity.predict_purchase_propensity(
        stage_raw_tables(read_raw_tables(spark, data_dir)), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments based on activity, orders and revenue."""
    return segments.segment_users(
        dim_users(stage_raw_tables(read_raw_tables(spark, data_dir)))
    )
