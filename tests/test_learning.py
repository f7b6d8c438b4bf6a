"""Evaluate models on held-out outcomes and check that those outcomes do not leak into predictions."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, data_dir, run_duckdb_sql
from tests.records import frame, values
from tillworks.definitions import load_sql_definitions
from tillworks.learning import queries
from tillworks.learning.categories import predict_category
from tillworks.learning.forecast import forecast_revenue
from tillworks.learning.propensity import predict_cancellation, predict_churn
from tillworks.learning.recommendations import recommend
from tillworks.learning.segments import segment

CUTOFF = queries.TRAINING_CUTOFF
START = queries.FORECAST_START
ORDER_SCHEMA = "order_id string, customer_id string, order_date date, status string, channel string"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def orders(spark):
    rng = Random(1)
    rows = [
        (
            f"O{i}",
            f"C{int(400 * rng.random() ** 2)}",
            CUTOFF + timedelta(days=rng.randrange(-400, 90)),
            rng.choice(["completed", "completed", "cancelled"]),
            rng.choice(["web", "store"]),
        )
        for i in range(1500)
    ]
    return frame(spark, rows, ORDER_SCHEMA)


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def collect_as_dict(df):
    return {row[0]: row[1] for row in df.collect()}


@pytest.mark.parametrize(
    ("query", "learned", "definition"),
    [
        (queries.customer_churn_model, "churn_probability", "churn_outcomes"),
        (
            queries.order_cancellation_model,
            "cancel_probability",
            "cancellation_outcomes",
        ),
        (queries.customer_segments, "segment", "customer_activity"),
        (
            queries.product_category_repair,
            "predicted_category",
            "products_to_categorize",
        ),
        (queries.daily_revenue_forecast, "forecast_revenue", "forecast_period_revenue"),
    ],
)
def test_scores_every_row_of_messy_data_and_other_columns_are_exact(
    spark, messy_dir, query, learned, definition
):
    result = query(spark, messy_dir).toArrow()
    assert result.num_rows > 0 and result[learned].to_pandas().notna().all()
    assert_same_rows(
        result.drop_columns(learned),
        run_duckdb_sql(load_sql_definitions()[definition], messy_dir),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_model_meets_auc_and_calibration_thresholds(usual_spark, scale):
    result = queries.customer_churn_model(usual_spark, data_dir(scale)).toPandas()
    assert result.customer_id.is_unique
    assert area_under_roc(result.churn_probability, result.churned) >= 0.78
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.1
    )


def test_churn_model_ignores_orders_on_or_after_cutoff(orders):
    history_df = orders.where(F.col("order_date") < CUTOFF)
    assert collect_as_dict(predict_churn(orders, CUTOFF)) == pytest.approx(
        collect_as_dict(predict_churn(history_df, CUTOFF))
    )


def test_churn_probability_defaults_to_half_without_training_data(spark):
    offsets = {"last day in time": (-1, 89), "a day late": (-1, 90), "new": (0,)}
    rows = [
        ("O", name, CUTOFF + timedelta(days=offset), "completed", "web")
        for name in offsets
        for offset in offsets[name]
    ]
    result = sorted(predict_churn(frame(spark, rows, ORDER_SCHEMA), CUTOFF).collect())
    assert result == [("a day late", 0.5, True), ("last day in time", 0.5, False)]


def test_cancellation_model_meets_auc_and_calibration_thresholds(usual_spark, folder):
    result = queries.order_cancellation_model(usual_spark, folder).toPandas()
    assert area_under_roc(result.cancel_probability, result.was_cancelled) >= 0.68
    assert result.cancel_probability.mean() == pytest.approx(
        result.was_cancelled.mean(), abs=0.03
    )


def test_cancellation_model_scores_every_new_order_and_ignores_its_status(orders):
    is_new = F.col("order_date") >= CUTOFF
    relabelled_df = orders.withColumn(
        "status", F.when(is_new, "cancelled").otherwise(F.col("status"))
    )
    scores = collect_as_dict(predict_cancellation(orders, CUTOFF))
    assert sorted(scores) == sorted(values(orders.where(is_new), "order_id"))
    assert scores == pytest.approx(
        collect_as_dict(predict_cancellation(relabelled_df, CUTOFF))
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def baseline_revenue(day):
        return 100 * day.weekday()

    past_dates = [START - timedelta(days=days_ago) for days_ago in range(1, 71)]
    rows = [
        (
            day,
            "web",
            Decimal(baseline_revenue(day) * (50 if day == past_dates[40] else 1)),
        )
        for day in past_dates
        if baseline_revenue(day)
    ]
    rows += [
        (START, "web", Decimal(10**9)),
        (START, "store", Decimal(1)),
        (date(1970, 1, 1), "mobile", Decimal(5)),
    ]
    forecast_df = forecast_revenue(
        frame(spark, rows, "order_date date, channel string, revenue decimal(18,2)"),
        START,
        7,
    )
    week = [START + timedelta(days=days_ahead) for days_ahead in range(7)]
    expected = {(day, "web"): baseline_revenue(day) for day in week} | {
        (day, "mobile"): 0 for day in week
    }
    assert {
        row[:2]: row.forecast_revenue for row in forecast_df.collect()
    } == pytest.approx(expected)


def test_weekly_seasonality_uses_full_history_but_excludes_outlier_dates(spark):
    def daily_revenue(days_ago):
        return 700 if days_ago <= 400 else (1300, 600)[days_ago % 7 > 0]

    rows = [
        (START - timedelta(days=days_ago), "web", Decimal(daily_revenue(days_ago)))
        for days_ago in range(1, 1401)
    ]
    rows += [
        (START - timedelta(weeks=weeks_ago, days=3), "web", Decimal(9))
        for weeks_ago in range(500, 900)
    ]
    forecast_df = forecast_revenue(
        frame(spark, rows, "order_date date, channel string, revenue decimal(18,2)"),
        START,
        2,
    )
    first, second = (row.forecast_revenue for row in sorted(forecast_df.collect()))
    assert first / second == pytest.approx(1300 / 600)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_five_segments_explain_most_of_the_variance(usual_spark, scale):
    result = queries.customer_segments(usual_spark, data_dir(scale)).toPandas()
    log_features = np.log1p(
        result[["recency_days", "order_count", "revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(result.segment).transform(
        "mean"
    )
    assert set(result.segment) == set(range(5))
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.35 * np.square(scaled_features.to_numpy()).sum()
    )


@pytest.mark.parametrize("amounts", [[], [3], [3, 3, 3], [1, 1, 900]])
def test_segmentation_handles_fewer_points_than_segments(spark, amounts):
    customers_df = frame(
        spark, [(amount, 7) for amount in amounts], "amount int, constant int"
    )
    result = segment(customers_df, ["amount", "constant"], segments=5).collect()
    assert len(result) == len(amounts)
    assert len(set(result)) == len({row.segment for row in result}) == len(set(amounts))


def test_recommendations_exclude_purchased_products_and_beat_bestseller_baseline(
    usual_spark, folder
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_duckdb_sql(load_sql_definitions()["purchases"], folder).to_pylist():
        (train if row["order_date"] < CUTOFF else holdout)[row["customer_id"]].add(
            row["product_id"]
        )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for row in (
        queries.product_recommendations(usual_spark, folder).toArrow().to_pylist()
    ):
        recommendations[row["customer_id"]][row["product_id"]] = row["list_rank"]
    assert recommendations.keys() == train.keys()

    hits = bestseller_hits = 0
    for customer, purchased in train.items():
        assert sorted(recommendations[customer].values()) == list(range(1, 11))
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommendations[customer]
        )
        hits += not holdout[customer].isdisjoint(recommendations[customer])
        bestseller_hits += not holdout[customer].isdisjoint(
            islice((p for p in bestsellers if p not in purchased), 10)
        )
    assert hits > bestseller_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(2)
    purchases = {
        (f"C{int(60 * rng.random() ** 3)}", f"P{int(90 * rng.random() ** 2)}")
        for _ in range(700)
    }
    categories = {product: f"kind {int(product[1:]) % 4}" for _, product in purchases}
    buyer_counts = Counter(product for _, product in purchases)
    category_counts = Counter(categories[product] for _, product in purchases)
    affinity = Counter(
        (customer, categories[product]) for customer, product in purchases
    )

    def score(customer, product):
        category = categories[product]
        return affinity[customer, category] * (
            buyer_counts[product] / category_counts[category]
        ) + 5 * (buyer_counts[product] / len(purchases))

    expected = []
    for customer in {customer for customer, _ in purchases}:
        ranked = sorted(
            (-score(customer, product), product)
            for product in buyer_counts
            if (customer, product) not in purchases
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(ranked[:3], start=1)
        ]
    rows = [
        (customer, product, categories[product]) for customer, product in purchases
    ] * 2
    purchases_df = frame(
        spark, rows, "customer_id string, product_id string, category string"
    )
    assert sorted(recommend(purchases_df, size=3).collect()) == sorted(expected)


def test_recommends_remaining_products_when_few_are_unpurchased(spark):
    purchases = {
        "all": range(60),
        "most": range(58),
        "popular": range(50),
        "one": range(1),
    }
    rows = [
        (customer, f"P{i}", f"kind {i % 2}")
        for customer in purchases
        for i in purchases[customer]
    ]
    recommendations = recommend(
        frame(spark, rows, "customer_id string, product_id string, category string"),
        size=3,
    ).collect()
    assert Counter(row.customer_id for row in recommendations) == {
        "most": 2,
        "popular": 3,
        "one": 3,
    }
    assert {row.product_id for row in recommendations if row.customer_id == "most"} == {
        "P58",
        "P59",
    }


def test_category_model_meets_holdout_accuracy_threshold(usual_spark, folder):
    result = queries.product_category_repair(usual_spark, folder).toPandas()
    holdout, missing = (
        result[result.row_kind == kind] for kind in ("holdout", "missing")
    )
    assert result.product_id.is_unique and result.predicted_category.notna().all()
    assert len(missing) > 0 and missing.actual_category.isna().all()
    assert (holdout.predicted_category == holdout.actual_category).mean() >= 0.85


def test_category_model_uses_discriminative_tokens_and_falls_back_to_majority_class(
    spark,
):
    train_rows = [("Red Spade", "Garden"), ("Blue Spade", "Garden")]
    train_rows += [
        ("Red Pan", "Kitchen"),
        ("Red Pot", "Kitchen"),
        ("Red Jar", "Kitchen"),
    ]
    train_df = frame(spark, train_rows * 3, "product_name string, category string")
    product_rows = [("P1", "red SPADE"), ("P2", "名前"), ("P3", "123")]
    products_df = frame(spark, product_rows, "product_id string, product_name string")
    assert collect_as_dict(predict_category(train_df, products_df)) == {
        "P1": "Garden",
        "P2": "Kitchen",
        "P3": "Kitchen",
    }
    assert (
        values(predict_category(train_df.limit(0), products_df), "predicted_category")
        == [None] * 3
    )
