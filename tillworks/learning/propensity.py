"""Predict customer churn and order cancellation using logistic regression on per-customer aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.rulebook import ORDERS
from tillworks.storage.scratch import materialize

# Light regularization keeps coefficients finite when features are collinear or classes are perfectly separable.
_L2_PENALTY = 1e-4

# Prior strength: a customer's own cancellation rate gets 50% weight once they have this many earlier orders.
_PRIOR_ORDERS = 5


def predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Train on SQL feature expressions and add the predicted `probability` of a boolean label to `scoring_df`.

    If the training data does not contain both classes, no model is fitted and every row gets the smoothed base rate.
    """
    inputs = {
        f"_feature_{i}": F.expr(feature).cast("double")
        for i, feature in enumerate(features)
    }
    # Collapse duplicate examples into weighted rows, so each training iteration scans only distinct examples.
    weighted_df = materialize(
        train_df.withColumns(inputs)
        .groupBy(*inputs, F.expr(f"int({label}) AS label"))
        .count()
    )
    total, positives = (
        weighted_df.selectExpr("sum(count) AS rows", "sum(count * label) AS positives")
        .fillna(0)
        .first()
    )
    if positives in (0, total):
        return scoring_df.withColumn(
            "probability", F.lit((positives + 1) / (total + 2))
        )

    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    # With few features, iteratively reweighted least squares (IRLS) needs far fewer passes than a gradient method.
    # Normalize the weights: its initial estimate depends on them, and it would diverge with raw counts.
    model = GeneralizedLinearRegression(
        family="binomial",
        regParam=_L2_PENALTY,
        tol=1e-4,
        weightCol="share",
        predictionCol="probability",
    ).fit(assembler.transform(weighted_df.withColumn("share", F.col("count") / total)))
    return model.transform(assembler.transform(scoring_df.withColumns(inputs))).drop(
        "features", *inputs
    )


def predict_churn(
    qualifying_orders_df: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return the churn probability and actual outcome for each customer with an order before `cutoff`.

    Churn means no order within `horizon_days` days from the cutoff. The model trains on snapshots taken one and
    two horizons earlier, whose labels were fully observed by the cutoff.
    """
    lookbacks = {f"orders_{days}d": days for days in (30, 90, 180, 365)}
    snapshots_df = materialize(
        qualifying_orders_df.withColumn(
            "horizons_back", F.expr("explode(array(0, 1, 2))")
        )
        .withColumn(
            "age",
            F.datediff(F.lit(cutoff), "order_date")
            - F.col("horizons_back") * horizon_days,
        )
        .groupBy("customer_id", "horizons_back")
        .agg(
            F.expr("count_if(age > 0) AS orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
            F.expr("max(age) AS tenure"),
            *(
                F.expr(f"count_if(age BETWEEN 1 AND {days}) AS {name}")
                for name, days in lookbacks.items()
            ),
            F.expr(f"count_if(age BETWEEN {1 - horizon_days} AND 0) = 0 AS churned"),
        )
        .filter("orders > 0")
    )
    # Inactivity is a stronger signal for frequent buyers, so estimate the orders missed at their usual order rate.
    missed_orders = f"recency * orders / (tenure - recency + {horizon_days})"
    features = [
        f"ln(1 + {metric})"
        for metric in ("orders", "recency", "tenure", missed_orders, *lookbacks)
    ]
    train_df = snapshots_df.filter("horizons_back > 0")
    scoring_df = snapshots_df.filter("horizons_back = 0")
    scored_df = predict_probability(train_df, scoring_df, features, "churned")
    return scored_df.selectExpr(
        "customer_id", "probability AS churn_probability", "churned"
    )


def predict_cancellation(orders_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the cancellation probability and actual outcome for each order on or after `cutoff`.

    The features are the channel and the customer's cancellation rate before the cutoff. Training orders
    use a leave-one-out rate to prevent target leakage.
    """
    orders_df = materialize(
        orders_df.withColumn("is_past", F.col("order_date") < cutoff).selectExpr(
            "order_id",
            "customer_id",
            "channel",
            "is_past",
            "status = 'cancelled' AS was_cancelled",
        )
    )
    history_df = orders_df.filter("is_past")
    base_rate = history_df.selectExpr(
        "(count_if(was_cancelled) + 1) / (count(*) + 2)"
    ).first()[0]
    customer_stats_df = history_df.groupBy("customer_id").agg(
        F.count("*").alias("placed"), F.count_if("was_cancelled").alias("dropped")
    )

    other_orders = "coalesce(placed, 0) - int(is_past)"
    other_cancellations = "coalesce(dropped, 0) - int(is_past AND was_cancelled)"
    smoothed_rate = f"({other_cancellations} + {_PRIOR_ORDERS * base_rate}D) / ({other_orders} + {_PRIOR_ORDERS})"
    df = lookup(orders_df, customer_stats_df, "customer_id", "left").withColumn(
        "rate", F.expr(smoothed_rate)
    )
    channel_features = [
        f"channel = '{name}'" for name in ORDERS.field("channel").allowed[1:]
    ]
    features = ["ln(rate / (1 - rate))", "rate", *channel_features]
    scored_df = predict_probability(
        df.filter("is_past"), df.filter("NOT is_past"), features, "was_cancelled"
    )
    return scored_df.selectExpr(
        "order_id", "probability AS cancel_probability", "was_cancelled"
    )
