"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from salesmill.models.categories import product_category_fill
from salesmill.models.forecast import forecast_weeks, sales_forecast
from salesmill.models.orders import delivery_time_estimate, refund_risk
from salesmill.models.recommendations import (
    select_top_offers,
    product_recommendations,
    relation_strengths,
)
from salesmill.models.segments import customer_segments
from salesmill.sql import expand_query
from tests.builders import generate_edge_case_tables, write_data_folder
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_final_plan,
    create_df,
    records,
    get_shared_data_dir,
    collect_row_counts,
)

ORDERS_SQL = """
    SELECT DISTINCT order_id, purchased_at >= '2024-01-01' AS is_newer, refunded_at IS NOT NULL AS refunded,
           CASE WHEN delivered_at >= purchased_at THEN date_diff('second', purchased_at, delivered_at) / 86400 END
               AS actual_days
    FROM dated_lines
"""


@pytest.fixture(params=["odd", "shared"])
def data_dir(request, odd_shop):
    return odd_shop if request.param == "odd" else get_shared_data_dir("sf0.1")


@pytest.fixture
def is_large(data_dir, odd_shop):
    """Return whether the dataset has enough training data for meaningful accuracy checks."""
    return data_dir != odd_shop


def run_reference_query(query, data_dir):
    return run_duckdb_query(expand_query(query), data_dir)


def test_refund_risk(spark, data_dir, is_large):
    result = refund_risk(spark, data_dir).toArrow()
    holdout = run_reference_query(
        f"SELECT order_id, refunded FROM ({ORDERS_SQL}) WHERE is_newer", data_dir
    )
    assert_same_rows(result.drop_columns("refund_probability"), holdout)

    orders = result.to_pandas()
    assert orders.refund_probability.between(0, 1).all()
    if is_large:
        positives = orders.refunded.sum()
        negatives = (~orders.refunded).sum()
        roc_auc = (
            orders.refund_probability.rank()[orders.refunded].mean()
            - (positives + 1) / 2
        ) / negatives
        assert roc_auc >= 0.6
        assert abs(orders.refund_probability.mean() - orders.refunded.mean()) <= 0.04


def test_delivery_time_estimate(spark, data_dir, is_large):
    result = delivery_time_estimate(spark, data_dir).toArrow()
    holdout = run_reference_query(
        f"SELECT order_id, actual_days FROM ({ORDERS_SQL}) WHERE is_newer", data_dir
    )
    assert_same_rows(result.drop_columns("estimated_days"), holdout)

    orders = result.to_pandas()
    assert orders.estimated_days.between(0, math.inf, inclusive="left").all()
    if is_large:
        (baseline,) = run_reference_query(
            f"SELECT median(actual_days) AS median FROM ({ORDERS_SQL}) WHERE NOT is_newer",
            data_dir,
        )
        mae = (orders.actual_days - orders.estimated_days).abs().mean()
        baseline_mae = (orders.actual_days - baseline["median"]).abs().mean()
        assert mae <= 0.85 * baseline_mae


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_shop, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    holdout_ids = {
        row["order_id"]
        for row in run_reference_query(f"FROM ({ORDERS_SQL}) WHERE is_newer", odd_shop)
    }
    tables["raw_order_status"] = [
        (
            (*row[:2], "2024-12-01", "2024-12-20", "2024-12-30")
            if row[0] in holdout_ids
            else row
        )
        for row in tables["raw_order_status"]
    ]
    modified_dir = write_data_folder(tmp_path, **tables)
    for model, label_col in [
        (refund_risk, "refunded"),
        (delivery_time_estimate, "actual_days"),
    ]:
        assert_same_rows(
            model(spark, modified_dir).drop(label_col),
            model(spark, odd_shop).drop(label_col),
        )


def test_orders_are_scored_without_training_data(spark, odd_shop):
    assert {
        row.refund_probability
        for row in refund_risk(spark, odd_shop, date(2000, 1, 1)).collect()
    } == {0.5}
    assert {
        row.estimated_days
        for row in delivery_time_estimate(spark, odd_shop, date(2000, 1, 1)).collect()
    } == {0}


@pytest.mark.parametrize("job", [refund_risk, delivery_time_estimate])
def test_regression_converges_and_warns_at_iteration_limit(
    spark, monkeypatch, caplog, job
):
    job(spark, get_shared_data_dir("sf0.01"))
    assert "had not settled" not in caplog.text
    monkeypatch.setattr("salesmill.models.orders.SAFETY_ITERATIONS", 2)
    job(spark, get_shared_data_dir("sf0.01"))
    assert "had not settled after 2 iterations" in caplog.text


def test_customer_segments(spark, data_dir, is_large):
    result = customer_segments(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment"),
        run_reference_query("FROM buyer_activity", data_dir),
    )

    buyers = result.to_pandas()
    assert set(buyers.segment) <= set(range(5))
    if is_large:
        log_features = np.log1p(
            buyers[["recency_days", "order_count", "revenue"]]
            .astype(float)
            .clip(lower=0)
        )
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(buyers.segment).mean().to_numpy()
        distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert len(centroids) == 5
        assert (
            distances[buyers.index, buyers.segment].sum()
            <= 0.45 * (scaled_features**2).to_numpy().sum()
        )
        assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95


def test_product_recommendations(spark, data_dir, is_large):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_reference_query(
        "FROM dated_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL",
        data_dir,
    ):
        (history if row["purchase_date"].year < 2024 else holdout)[
            row["customer_id"]
        ].add(row["product_id"])
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )

    offers = defaultdict(dict)
    for row in records(product_recommendations(spark, data_dir)):
        offers[row["customer_id"]][row["product_id"]] = row["place"]
    assert offers.keys() <= history.keys()
    for customer, owned in history.items():
        assert sorted(offers[customer].values()) == list(
            range(1, min(10, len(buyer_counts) - len(owned)) + 1)
        )
        assert all(
            product in buyer_counts and product not in owned
            for product in offers[customer]
        )

    if is_large:
        ranking = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            c: [p for p in ranking[: len(owned) + 10] if p not in owned][:10]
            for c, owned in history.items()
        }
        hits = sum(
            not holdout[customer].isdisjoint(offers[customer]) for customer in history
        )
        baseline_hits = sum(
            not holdout[customer].isdisjoint(baseline[customer]) for customer in history
        )
        assert hits > baseline_hits


def test_top_offers_match_brute_force_scoring(spark):
    rng = random.Random(4)
    products = range(30)
    top_k = 2
    popularity = {product: 1 / (2 + product // 3) for product in products}
    relations = {
        (a, b): popularity[b] + rng.randrange(3)
        for a in products
        for b in rng.sample(products, 12)
    }
    history = {
        customer: rng.sample(products, rng.choice([1, 2, 5, 20, 28, 29, 30]))
        for customer in range(60)
    }

    expected = Counter()
    for customer, owned in history.items():
        scores = {
            b: max(relations.get((a, b), popularity[b]) for a in owned)
            for b in products
            if b not in owned
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :top_k
        ]
        expected.update(
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        )

    purchases = [
        (customer, product, len(owned))
        for customer, owned in history.items()
        for product in owned
    ]
    actual = select_top_offers(
        create_df(spark, "customer_id int, product_id int, owned int", purchases),
        create_df(
            spark,
            "offer_id int, score double, rank int",
            [(*entry, entry[0]) for entry in popularity.items()],
        ),
        create_df(
            spark,
            "product_id int, offer_id int, score double",
            [(*pair, relations[pair]) for pair in relations],
        ),
        top_k,
    )
    assert collect_row_counts(actual) == expected


def test_relation_strengths_are_computed_without_a_join(spark, many_partitions):
    purchases = [(customer, product) for customer in "ab" for product in range(3)]
    relations = relation_strengths(
        create_df(spark, "customer_id string, product_id long", purchases)
    )
    assert "Join" not in get_final_plan(relations)
    assert collect_row_counts(relations.select("support", "strength")) == {
        (2, 2 / 9): 6
    }


def test_large_order_pairs_are_weighted_equally_without_guest_account_pair_explosion(
    spark,
):
    purchases = [
        (customer, product) for customer in ("a", "b") for product in range(12)
    ]
    guest = spark.range(100_000).selectExpr("'guest'", "id")
    relations = relation_strengths(
        create_df(spark, "customer_id string, product_id long", purchases).union(guest)
    )
    assert collect_row_counts(relations.select("support", "strength")) == {
        (3, 3 / 38): 12 * 11
    }


def test_sales_forecast(spark, data_dir, is_large):
    expected = run_reference_query(
        """
        SELECT category, week_start, count(*) FILTER (purchase_date - week_start BETWEEN 0 AND 6) AS actual_units,
               count(*) FILTER (DATE '2024-11-04' - purchase_date BETWEEN 1 AND 56) / 8 AS recent_mean
        FROM (SELECT *, DATE '2024-11-04' + 7 * unnest(range(8))::INTEGER AS week_start FROM dated_lines)
        WHERE category IS NOT NULL GROUP BY 1, 2 HAVING min(purchase_date) < '2024-11-04'
        """,
        data_dir,
    )
    baseline_error = sum(
        abs(row["actual_units"] - row.pop("recent_mean")) for row in expected
    )
    result = sales_forecast(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("forecast_units"), expected)

    weeks = result.to_pandas()
    assert weeks.forecast_units.between(0, math.inf, inclusive="left").all()
    if is_large:
        assert (
            weeks.actual_units - weeks.forecast_units
        ).abs().sum() <= 0.8 * baseline_error


def test_forecast_scales_prior_year_seasonality_to_current_level(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(670)]
    peak_days = {date(2023, 11, 11) + timedelta(offset) for offset in range(7)}
    rows = [
        ("toys", day, 30 if day in peak_days else 10 * (day.year - 2022))
        for day in days
    ]
    daily_sales = create_df(
        spark, "category string, purchase_date date, units long", rows
    )
    forecast = forecast_weeks(daily_sales, date(2024, 11, 1), 3)
    assert [row.forecast_units for row in sorted(forecast.collect())] == pytest.approx(
        [140, 300, 260]
    )


def test_seasonal_only_category_is_forecast_from_all_past_seasons(spark):
    def build_season_rows(category, years_ago, units):
        return [
            (category, date(2024 - years_ago, 11, 4) + timedelta(day), units)
            for day in range(14)
        ]

    rows = [
        row
        for years_ago in (1, 2, 3)
        for row in build_season_rows("trees", years_ago, 100)
    ] + build_season_rows("sledges", 6, 60)
    rows += [("trees", date(2024, 10, 1), 1)]
    history = create_df(spark, "category string, purchase_date date, units long", rows)
    forecast = forecast_weeks(history, date(2024, 11, 4), weeks=2)
    assert collect_row_counts(forecast.select("category", "forecast_units")) == {
        ("trees", 700.0): 2,
        ("sledges", 70.0): 2,
    }


def test_product_category_fill(spark, data_dir, is_large):
    result = product_category_fill(spark, data_dir).toArrow()
    labels_sql = """
        SELECT product_id,
               min(category) FILTER (category NOT IN ('N/A', 'n/a', '#N/A', 'NaN', 'NULL', 'null', 'None'))
                   AS known_category
        FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1
    """
    assert_same_rows(
        result.drop_columns("predicted_category"),
        run_reference_query(labels_sql, data_dir),
    )

    products = pd.DataFrame(records(result))
    label_counts = Counter(products.known_category.dropna())
    assert all(
        label_counts[predicted] > (predicted == label)
        for _, label, predicted in products.itertuples(index=False)
    )
    if is_large:
        labelled = products.dropna(subset="known_category")
        assert (labelled.known_category == labelled.predicted_category).mean() >= 0.8


def test_product_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    def predict_categories(folder, *rows):
        data_dir = write_data_folder(
            tmp_path / folder, raw_products=[(*row, None, None) for row in rows]
        )
        return dict(
            list(
                collect_row_counts(
                    product_category_fill(spark, data_dir).drop("known_category")
                )
            )
        )

    lamp_rows = [("a", "unique lamp", "Lamps"), ("a", "unique lamp too", "Lights")]
    assert predict_categories("alone", *lamp_rows, ("b", None, None)) == {
        "a": None,
        "b": "Lamps",
    }
    desk_rows = [("c", "desk", "Desks"), ("d", "desk", "Desks")]
    assert predict_categories("among", *lamp_rows, *desk_rows) == dict.fromkeys(
        "acd", "Desks"
    )
