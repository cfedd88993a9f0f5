"""Models must beat a simple baseline on held-out data, without target leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.shops import NOON, generate_skewed_dirty_shop, make_sale, get_sample_shop_dir
from tillbook.models.anomalies import SCORE_COMPONENTS, score_anomalies
from tillbook.models.forecast import forecast_category_sales
from tillbook.models.imputation import impute_categories
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import predict_repeat_purchases
from tillbook.models.segments import segment_customers
from tillbook.plans import estimates
from tillbook.plans.customers import CUSTOMER_RFM_SCORES_SQL
from tillbook.plans.estimates import FORECAST_FROM, HELD_OUT_FROM, HELD_OUT_TO
from tillbook.schemas import TRANSACTION_DDL
from tillbook.sources.tables import read_table


@pytest.fixture(scope="module")
def shop():
    return get_sample_shop_dir("sf0.1")


@pytest.fixture(scope="module")
def stored(shop):
    select_sql = "SELECT *, transaction_date::DATE AS day, if(isfinite(total_amount), total_amount, 0) AS amount"
    return run_sql(f"{select_sql} FROM stored_transactions", shop).to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, shop, stored):
    daily_sales = stored.groupby(["day", "product_category"]).amount.sum().to_dict()
    forecast = collect_sorted_tuples(estimates.category_sales_forecast(spark, shop))
    assert len(forecast) == 28 * len(
        {category for day, category in daily_sales if day < FORECAST_FROM}
    )
    error = naive_error = 0
    for day, category, predicted, actual in forecast:
        assert 0 <= predicted < math.inf and actual == pytest.approx(
            daily_sales.get((day, category), 0)
        )
        same_weekday = FORECAST_FROM + timedelta(
            days=(day - FORECAST_FROM).days % 7 - 7
        )
        error += abs(predicted - actual)
        naive_error += abs(daily_sales.get((same_weekday, category), 0) - actual)
    assert error < naive_error


def test_forecast_follows_steady_growth(frame):
    """Noise averages out in a large shop, so lagging the trend would be the main source of error."""
    timestamps = {
        days_ago: datetime(2024, 11, 30, 12) - timedelta(days=days_ago)
        for days_ago in range(300)
    }
    sales = [
        make_sale(
            f"t{days_ago}", (9 + ts.weekday()) * 0.998**days_ago, transaction_date=ts
        )
        for days_ago, ts in timestamps.items()
    ]
    forecast = collect_sorted_tuples(
        forecast_category_sales(frame(sales, TRANSACTION_DDL), FORECAST_FROM)
    )
    assert len(forecast) == 28 and all(
        row[2] == pytest.approx(row[3], rel=0.001) for row in forecast
    )


def test_forecast_uses_older_history(spark, shop):
    stored_df = read_table(spark, shop, "stored_transactions")
    is_old = F.col("transaction_date") < FORECAST_FROM - timedelta(weeks=40)
    scaled_df = stored_df.withColumn(
        "total_amount", F.col("total_amount") * F.when(is_old, 1000).otherwise(1)
    )
    before, after = (
        collect_sorted_tuples(forecast_category_sales(df, FORECAST_FROM))
        for df in (stored_df, scaled_df)
    )
    assert (
        0.001
        < abs(sum(row[2] for row in after) / sum(row[2] for row in before) - 1)
        < 0.5
    )


def test_segments_are_compact(spark, shop):
    segments = estimates.customer_segments(spark, shop).toArrow()
    rfm_scores = run_sql(CUSTOMER_RFM_SCORES_SQL, shop)
    assert_same_rows(
        collect_sorted_tuples(segments.select(range(4))),
        collect_sorted_tuples(rfm_scores.select(range(4))),
    )

    customers = segments.to_pandas()
    features = np.log1p(
        customers[["recency_days", "n_transactions", "total_spend"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == list(range(5))
        and centroids.total_spend.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


def test_identical_customers_share_a_segment(frame):
    sales_df = frame(
        [make_sale(f"t{i}", customer_id=f"c{i}") for i in range(9)], TRANSACTION_DDL
    )
    assert {row.segment for row in segment_customers(sales_df).collect()} == {0}


def test_repeat_purchase_model_is_calibrated_and_beats_recency_baseline(
    spark, shop, stored
):
    valid_sales = stored.dropna(subset=["customer_id", "day"])
    history = (
        valid_sales[valid_sales.day < HELD_OUT_FROM]
        .groupby("customer_id")
        .day.agg(["size", "max"])
    )
    held_out_buyers = valid_sales[
        valid_sales.day.between(HELD_OUT_FROM, HELD_OUT_TO)
    ].customer_id
    scored = (
        estimates.repeat_purchase_model(spark, shop)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert scored.n_before.to_dict() == history["size"].to_dict()
    assert list(scored.bought_again) == list(scored.index.isin(held_out_buyers))
    assert abs(scored.probability.mean() - scored.bought_again.mean()) <= 0.1
    recency_auc = roc_auc(history["max"].map(date.toordinal), scored.bought_again)
    assert roc_auc(scored.probability, scored.bought_again) > recency_auc


def test_recommendations_beat_bestseller_baseline(spark, shop, stored):
    valid_sales = stored.dropna(subset=["customer_id", "product_id", "day"]).query(
        "customer_id != 'guest'"
    )
    training = valid_sales[valid_sales.day < HELD_OUT_FROM]
    held_out = valid_sales[valid_sales.day >= HELD_OUT_FROM]
    purchased = training.groupby("customer_id").product_id.agg(set).to_dict()
    bought_later = set(zip(held_out.customer_id, held_out.product_id))
    bestsellers = (
        training.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
    )
    bestseller_hits = sum(
        (customer, product) in bought_later
        for customer, products in purchased.items()
        for product in [
            p for p in bestsellers.index[: len(products) + 5] if p not in products
        ][:5]
    )

    recommendations = (
        estimates.product_recommendations(spark, shop)
        .toPandas()
        .sort_values("rec_rank")
    )
    pairs = list(zip(recommendations.customer_id, recommendations.product_id))
    assert len(set(pairs)) == len(pairs) == 5 * len(purchased)
    assert not any(product in purchased[customer] for customer, product in pairs)
    assert recommendations.groupby("customer_id").score.is_monotonic_decreasing.all()
    assert list(recommendations.bought_later) == [
        pair in bought_later for pair in pairs
    ]
    assert recommendations.bought_later.sum() > bestseller_hits


def test_recommends_remaining_products_when_few_are_unpurchased(frame):
    purchases = [("ada", f"p{i}") for i in range(9)] + [("bo", "p9")]
    sales = [
        make_sale(product, customer_id=customer, product_id=product)
        for customer, product in purchases
    ]
    recommendations_df = recommend_products(
        frame(sales, TRANSACTION_DDL), HELD_OUT_FROM
    ).select("customer_id", "product_id")
    assert collect_sorted_tuples(recommendations_df) == [
        ("ada", "p9"),
        *(("bo", f"p{i}") for i in range(5)),
    ]


@pytest.mark.parametrize(
    "predict, outcome",
    [
        (lambda df: forecast_category_sales(df, HELD_OUT_FROM), "actual_sales"),
        (
            lambda df: predict_repeat_purchases(df, HELD_OUT_FROM, HELD_OUT_TO),
            "bought_again",
        ),
        (lambda df: recommend_products(df, HELD_OUT_FROM), "bought_later"),
    ],
)
def test_held_out_sales_do_not_leak_into_predictions(spark, predict, outcome):
    sales_df = read_table(spark, get_sample_shop_dir("sf0.001"), "stored_transactions")
    training_df = sales_df.where(f"transaction_date < '{HELD_OUT_FROM}'")
    assert_same_rows(
        collect_sorted_tuples(predict(sales_df).drop(outcome)),
        collect_sorted_tuples(predict(training_df).drop(outcome)),
    )


def test_imputed_categories_match_product_mode(spark, shop, stored):
    counts = stored.groupby(["product_id", "product_category"]).size()
    modes = set(counts[counts == counts.groupby("product_id").transform("max")].index)
    predicted = estimates.category_imputation(spark, shop).toPandas()
    assert sorted(predicted.transaction_id) == sorted(
        stored[stored.product_category.isna()].transaction_id
    )
    assert predicted.confidence.between(0, 1).all()
    evaluable = predicted[predicted.product_id.isin({product for product, _ in modes})]
    assert (
        np.mean(
            [
                pair in modes
                for pair in zip(evaluable.product_id, evaluable.predicted_category)
            ]
        )
        >= 0.9
    )


def test_imputation_ignores_case_and_falls_back_to_most_frequent_category(frame):
    tent = {
        "product_name": "Dome tent",
        "product_brand": "Fell",
        "product_category": "camping",
    }
    tents = [make_sale(f"a{i}", **tent) for i in range(400)]
    spoons = [make_sale(f"b{i}") for i in range(500)]
    unlabeled = [
        make_sale(
            "tent",
            product_name="DOME TENT",
            product_brand="fell",
            product_category=None,
        ),
        make_sale(
            "blank", product_name=None, product_brand=None, product_category=None
        ),
    ]
    predicted_df = impute_categories(frame(tents + spoons + unlabeled, TRANSACTION_DDL))
    assert {row[0]: row[2] for row in collect_sorted_tuples(predicted_df)} == {
        "blank": "kitchenware",
        "tent": "camping",
    }
    assert {
        row[2:]
        for row in collect_sorted_tuples(
            impute_categories(frame(unlabeled, TRANSACTION_DDL))
        )
    } == {(None, None)}


def test_injected_anomalies_rank_highest_with_expected_reasons(frame):
    normal_sales = [
        make_sale(f"t{i}", 10.0 + i % 5, customer_id=f"c{i % 4}") for i in range(400)
    ]
    anomalies = [
        make_sale("amount", 900.0, customer_id="c0"),
        make_sale("price", customer_id="c1", product_price=500.0),
        make_sale(
            "hour",
            customer_id="c2",
            transaction_date=datetime.combine(NOON.date(), datetime.min.time()),
        ),
        make_sale("payment", customer_id="c3", payment_method="voucher"),
    ]
    ranked_df = score_anomalies(
        frame(normal_sales + anomalies, TRANSACTION_DDL)
    ).orderBy("anomaly_score", ascending=False)
    assert {row.transaction_id: row.main_reason for row in ranked_df.take(4)} == {
        name: name for name in SCORE_COMPONENTS
    }


def test_dirty_transactions_each_get_one_finite_score(frame):
    sales = generate_skewed_dirty_shop()["stored_transactions"]
    scored = collect_dicts(score_anomalies(frame(sales, TRANSACTION_DDL)))
    assert sorted(row["transaction_id"] for row in scored) == sorted(
        row["transaction_id"] for row in sales
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in scored)
