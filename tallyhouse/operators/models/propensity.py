"""Purchase propensity scoring using logistic regression on each user's recent activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.warehouse.marts import COMPLETED
from tallyhouse.operators.warehouse.staging import StagedTables
from tallyhouse.runtime.scratch import checkpoint_to_scratch

HORIZON_DAYS = 28

# Activity counts decay at several half-lives, so the model can weigh recent against long-term activity.
_HALF_LIFE_DAYS = (7, 28, 365)
_COUNT_COLUMNS = [
    f"{activity}_{half_life}"
    for activity in ("events", "orders", "completed")
    for half_life in _HALF_LIFE_DAYS
]
_FEATURES = [
    *(f"log1p(coalesce({column}, 0))" for column in _COUNT_COLUMNS),
    "if(plan = 'pro', 1d, 0d)",
    "if(plan = 'enterprise', 1d, 0d)",
    f"pow(0.5, tenure_days / {_HALF_LIFE_DAYS[0]})",
]


def predict_purchase_propensity(
    staged: StagedTables, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the purchase probability ``p_buy`` and actual outcome over the horizon for each user known at ``cutoff``.

    The model is trained on a snapshot one horizon earlier, which prevents leakage from after the cutoff. If the
    order history covers less than two horizons, it is trained on a shorter one and the probability is scaled up.
    """
    history_days = (
        staged.orders.agg(F.datediff(F.lit(cutoff), F.min("order_date"))).first()[0]
        or 0
    )
    training_days = min(horizon_days, max(history_days // 2, 1))
    probability = _fit(
        _build_user_features(
            staged, cutoff - timedelta(days=training_days), training_days
        )
    )
    p_buy = 1 - (1 - probability) ** (horizon_days / training_days)
    return _build_user_features(staged, cutoff, horizon_days).select(
        "user_id", "bought", p_buy.alias("p_buy")
    )


def _build_user_features(
    staged: StagedTables, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each user's features from data before ``cutoff``, and the ``bought`` label from the following horizon."""
    start, end = (
        f"timestamp_ntz '{bound}'"
        for bound in (cutoff, cutoff + timedelta(days=horizon_days))
    )

    def decayed_count_aggs(
        activity: str, date_column: str, condition: str
    ) -> list[Column]:
        age = f"datediff(date '{cutoff}', {date_column})"
        weights = {
            f"{activity}_{half_life}": f"pow(0.5d, {age} / {half_life})"
            for half_life in _HALF_LIFE_DAYS
        }
        return [
            F.expr(f"sum(if({condition}, {weight}, 0)) as {name}")
            for name, weight in weights.items()
        ]

    events = (
        staged.events.where(f"event_ts < {start}")
        .groupBy("user_id")
        .agg(*decayed_count_aggs("events", "event_date", "true"))
    )
    orders = (
        staged.orders.where(f"order_ts < {end}")
        .groupBy("user_id")
        .agg(
            *decayed_count_aggs("orders", "order_date", f"order_ts < {start}"),
            *decayed_count_aggs(
                "completed",
                "order_date",
                f"order_ts < {start} and status = '{COMPLETED}'",
            ),
            F.expr(
                f"bool_or(order_ts >= {start} and status = '{COMPLETED}') as bought"
            ),
        )
    )
    users = staged.users.withColumn(
        "tenure_days", F.datediff(F.lit(cutoff), "signup_date")
    ).where("tenure_days > 0")
    return (
        users.join(events, "user_id", "left")
        .join(orders, "user_id", "left")
        .fillna(False, "bought")
    )


def _fit(training: DataFrame) -> Column:
    """Return the fitted probability as an expression, or a smoothed base rate if only one class is present."""
    features = [F.expr(feature) for feature in _FEATURES]
    examples = checkpoint_to_scratch(
        training.select(
            F.array(*features).alias("features"), F.expr("double(bought) as label")
        )
    )
    n_users, n_buyers = examples.agg(
        F.count("*"), F.expr("count_if(label = 1)")
    ).first()
    if n_buyers in (0, n_users):
        return F.lit((n_buyers + 1) / (n_users + 2))
    regression = LogisticRegression(regParam=1 / n_users, maxIter=50, tol=1e-4)
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    log_odds = sum(
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-(log_odds + model.intercept)))
