"""Retention model that predicts which accounts will order again within a month.

Training data comes from historical monthly snapshots: each holds an account's recency and
frequency features, labeled by whether it ordered in the following month. A logistic regression is
fitted to these snapshots and applied to the current one.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, to_date

from platerun.workspace import cached, materialize

_FEATURES = {
    "frequency": "ln(past_orders)",
    "recency": "ln(days_since_last)",
    "tenure": "ln(days_since_first)",
    "last_month": "log1p(orders_30d)",
    "last_quarter": "log1p(orders_90d)",
    # Expected number of orders since the last one, at the account's historical order rate.
    "overdue": "log1p(days_since_last * past_orders / (days_since_first - days_since_last + 30))",
}
_L2_PENALTY = 1e-3
# Rounding removes floating-point noise from distributed summation order, making runs reproducible.
_COEFFICIENT_DECIMALS = 5


def predict_return(
    orders: DataFrame, as_of: date, training_months: int = 4
) -> DataFrame:
    """Predict each existing account's probability of ordering in the month starting at ``as_of``.

    Only orders before ``as_of`` affect the prediction. ``returned`` is the observed outcome. If the
    training labels contain only one class, no model is fitted and every account gets the
    Laplace-smoothed retention rate.

    Args:
        training_months: number of monthly snapshots before ``as_of`` to train on. Each snapshot's
            features always cover all earlier orders.
    """
    snapshots = materialize(
        _build_account_snapshots(orders, as_of, training_months), "snapshots"
    ).withColumns({name: expr(formula) for name, formula in _FEATURES.items()})
    probability = _fit(snapshots.filter("months_back > 0"))
    return snapshots.filter("months_back = 0").select(
        "user_id",
        "past_orders",
        "days_since_last",
        "returned",
        probability.alias("return_probability"),
    )


def _build_account_snapshots(
    orders: DataFrame, as_of: date, training_months: int
) -> DataFrame:
    """Build a snapshot of each account at ``as_of`` and at the start of each training month."""
    agg_exprs = (
        "count_if(days_ago > 0) AS past_orders",
        "count_if(days_ago BETWEEN 1 AND 30) AS orders_30d",
        "count_if(days_ago BETWEEN 1 AND 90) AS orders_90d",
        "min(days_ago) FILTER (WHERE days_ago > 0) AS days_since_last",
        "max(days_ago) AS days_since_first",
        "bool_or(days_ago <= 0 AND date < add_months(as_of, 1 - months_back)) AS returned",
    )
    return (
        orders.dropna(subset=["user_id", "delivery_date"])
        .select(
            "user_id", to_date("delivery_date").alias("date"), lit(as_of).alias("as_of")
        )
        .selectExpr("*", f"explode(sequence(0, {training_months})) AS months_back")
        .selectExpr("*", "datediff(add_months(as_of, -months_back), date) AS days_ago")
        .groupBy("user_id", "months_back")
        .agg(*map(expr, agg_exprs))
        .filter("past_orders > 0")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the features."""
    total_count, positive_count = examples.selectExpr(
        "count(*)", "count_if(returned)"
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)
    with cached(
        assembled.selectExpr("features", "double(returned) AS label")
    ) as training:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY
        ).fit(training)
    coefficients = (model.intercept, *model.coefficients)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DECIMALS) for value in coefficients
    )
    terms = [
        col(name) * weight for name, weight in zip(_FEATURES, weights, strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, lit(intercept))))
