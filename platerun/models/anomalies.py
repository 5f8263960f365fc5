"""Per-account anomaly scoring for orders.

Each order has five features: price, charge, distance, hour and place. An account's baseline for a
feature is its leave-one-out mean and variance, so an outlier can't mask itself. Baselines are shrunk
towards a global prior so that new accounts can be scored too. The score sums the features' negative
log-likelihoods (up to a constant) under heavy-tailed Student's t-distributions, which ranks several
moderate deviations above a single extreme one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, zip_with

from platerun.functions.geo import KM_PER_DEGREE, is_located
from platerun.functions.pricing import CHARGE_PER_KM, DISTANCE_RANGE_KM
from platerun.operators.ordered_groups import OrderedGroups, RunningSum
from platerun.operators.skew import salted_join
from platerun.schemas import GUEST_ACCOUNT
from platerun.workspace import materialize

_TIME_OF_DAY_ANGLE_SQL = "radians(hour(delivery_date) * 15 + minute(delivery_date) / 4)"
_TARIFF_KM_SQL = f"greatest(0, least(delivery_distance, {10 * DISTANCE_RANGE_KM[1]}))"

# Each feature is a 2D point (x, y), with a null x if the value is missing. The charge excludes its
# distance component, and the hour is cyclically encoded to avoid a discontinuity at midnight.
ANOMALY_FEATURES = {
    "price": ("asinh(food_price / 1000)", "0"),
    "charge": (
        f"asinh((delivery_charge - {CHARGE_PER_KM} * {_TARIFF_KM_SQL}) / 3000)",
        "0",
    ),
    "distance": ("asinh(delivery_distance)", "0"),
    "hour": (f"cos({_TIME_OF_DAY_ANGLE_SQL})", f"sin({_TIME_OF_DAY_ANGLE_SQL})"),
    "place": (
        f"if(located, destination_lat * {KM_PER_DEGREE}D, NULL)",
        f"if(located, destination_lon * {KM_PER_DEGREE}D, NULL)",
    ),
}

# Weight of the prior variance in an account's variance estimate, as a pseudo-count of orders.
_PRIOR_ORDERS = 4
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 1e-4


def score_orders(orders: DataFrame) -> DataFrame:
    """Return each order's anomaly score, rank (1 is the most anomalous) and feature deviations.

    ``<feature>_deviation`` is the distance from the account's baseline in standard deviations, and
    ``main_reason`` is the feature with the largest deviation. Orders with a null ``user_id`` are
    assigned to the guest account.
    """
    point_exprs = [
        f"struct(double({x}) AS x, double({y}) AS y)"
        for x, y in ANOMALY_FEATURES.values()
    ]
    features = orders.withColumn("located", is_located()).selectExpr(
        "delivery_id",
        "user_id",
        f"coalesce(user_id, '{GUEST_ACCOUNT}') AS account",
        *[
            f"{expr} AS {feature}"
            for feature, expr in zip(ANOMALY_FEATURES, point_exprs, strict=True)
        ],
    )
    baselines = materialize(_compute_account_baselines(features), "habits")
    deviations = salted_join(features, baselines, ["account"]).selectExpr(
        "delivery_id", "user_id", *map(_deviation_sql, ANOMALY_FEATURES)
    )
    deviation_columns = [f"{feature}_deviation" for feature in ANOMALY_FEATURES]
    terms = [
        f"zeroifnull(log1p({name} * {name} / {_DEGREES_OF_FREEDOM}))"
        for name in deviation_columns
    ]
    score_sql = _round_sql(f"({' + '.join(terms)}) * ({_DEGREES_OF_FREEDOM} + 1) / 2")
    reasons_sql = ", ".join(
        f"struct({name}_deviation AS size, '{name}' AS aspect)"
        for name in ANOMALY_FEATURES
    )
    scored = materialize(
        deviations.withColumn("unusual_score", F.expr(score_sql)), "scores"
    )
    return _with_anomaly_rank(scored).selectExpr(
        "delivery_id",
        "user_id",
        "unusual_rank",
        "unusual_score",
        f"greatest({reasons_sql}).aspect AS main_reason",
        *deviation_columns,
    )


def _compute_account_baselines(features: DataFrame) -> DataFrame:
    """Return one row per account, with each feature's baseline in ``<feature>_habit``."""
    stats_exprs = [
        f"struct(count({name}.x) AS n, sum({name}.x) AS x, sum({name}.y) AS y, "
        f"sum({name}.x * {name}.x + {name}.y * {name}.y) AS squares)"
        for name in ANOMALY_FEATURES
    ]
    account_stats = features.groupBy("account").agg(
        array(*map(F.expr, stats_exprs)).alias("sums")
    )
    account_stats = materialize(account_stats, "habits")
    baselines = account_stats.withColumn(
        "everyone", _compute_global_priors(account_stats).scalar()
    ).select("account", zip_with("sums", "everyone", _shrink_to_prior).alias("habits"))
    return baselines.selectExpr(
        "account",
        *[
            f"habits[{i}] AS {feature}_habit"
            for i, feature in enumerate(ANOMALY_FEATURES)
        ],
    )


def _compute_global_priors(account_stats: DataFrame) -> DataFrame:
    """Return one array holding each feature's global mean, its weight and within-account variance.

    The lower the between-account variance, the more orders it takes to outweigh the global mean.
    """
    pooled_exprs = (
        "sum(x) / sum(n) AS x",
        "sum(y) / sum(n) AS y",
        "sum(squares) / sum(n) - pow(hypot(sum(x), sum(y)) / sum(n), 2) AS total",
        "try_divide(sum(squares - (x * x + y * y) / n), sum(n) - count(x)) AS within",
    )
    return (
        account_stats.selectExpr("posexplode(sums) AS (aspect_no, own)")
        .selectExpr(
            "aspect_no", "nullifzero(own.n) AS n", "own.x", "own.y", "own.squares"
        )
        .groupBy("aspect_no")
        .agg(*map(F.expr, pooled_exprs))
        .selectExpr(
            "*", f"greatest(coalesce(within, total), {_MIN_VARIANCE}) AS variance"
        )
        .selectExpr(
            "*", f"variance / greatest(total - variance, {_MIN_VARIANCE}) AS weight"
        )
        .selectExpr(
            "sort_array(collect_list(struct(aspect_no, x, y, weight, variance)))"
        )
    )


def _shrink_to_prior(own: Column, everyone: Column) -> Column:
    """Shrink an account's mean and scatter for one feature towards the global prior."""
    total_weight = own.n + everyone.weight
    x, y = (
        (own[axis] + everyone.weight * everyone[axis]) / total_weight for axis in "xy"
    )
    sum_squares = own.squares + everyone.weight * (everyone.x**2 + everyone.y**2)
    prior_scatter = _PRIOR_ORDERS * everyone.variance
    return struct(
        x.alias("x"),
        y.alias("y"),
        (total_weight / (own.n - 1 + everyone.weight)).alias("pull"),
        (sum_squares - total_weight * (x**2 + y**2)).alias("scatter"),
        prior_scatter.alias("usual_scatter"),
        (own.n - 1 + _PRIOR_ORDERS).alias("evidence"),
    )


def _deviation_sql(aspect: str) -> str:
    """Build SQL for an order's standardized distance from its account's leave-one-out baseline.

    ``pull`` corrects for the order's own influence on the mean.
    """
    baseline = f"{aspect}_habit"
    order_scatter = f"({baseline}.pull * (pow({aspect}.x - {baseline}.x, 2) + pow({aspect}.y - {baseline}.y, 2)))"
    remaining_scatter = (
        f"greatest({baseline}.scatter - {order_scatter}, 0) + {baseline}.usual_scatter"
    )
    return (
        _round_sql(
            f"sqrt({order_scatter} * {baseline}.evidence / ({remaining_scatter}))"
        )
        + f" AS {aspect}_deviation"
    )


def _round_sql(expr: str) -> str:
    """Round to three decimals to remove floating-point noise from distributed summation order."""
    return f"rint({expr} * 1000) / 1000"


def _with_anomaly_rank(scored: DataFrame) -> DataFrame:
    """Add the global ``unusual_rank`` by ranking in parallel within integer score buckets.

    The score is a sum of logarithms, so there are at most a few hundred bucket counts to collect.
    """
    bucketed = scored.selectExpr(
        "*", "floor(unusual_score) AS band", "-unusual_score AS descending"
    )
    bucket_sizes = sorted(bucketed.groupBy("band").count().collect(), reverse=True)
    offsets = accumulate((size for _, size in bucket_sizes), initial=0)
    offsets_sql = (
        ", ".join(
            f"{bucket}L, {offset}L"
            for (bucket, _), offset in zip(bucket_sizes, offsets)
        )
        or "0L, 0L"
    )
    return (
        OrderedGroups(bucketed, ["band"], ["descending", "delivery_id"])
        .with_columns(bucketed, rank_in_band=RunningSum(lit(1)))
        .withColumn("unusual_rank", F.expr(f"map({offsets_sql})[band] + rank_in_band"))
    )
