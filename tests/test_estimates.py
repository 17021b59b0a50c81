"""Test sketch-based estimates against exact results."""

import bisect

import pytest

from salesmill.reports import estimates
from salesmill.sql import expand_query
from tests.support import run_duckdb_query, get_shared_data_dir


@pytest.fixture(params=["odd", "shared"])
def data_dir(request, odd_shop):
    return odd_shop if request.param == "odd" else get_shared_data_dir("sf0.1")


def run_reference_query(query, data_dir):
    return [
        tuple(row.values()) for row in run_duckdb_query(expand_query(query), data_dir)
    ]


def test_distinct_customer_estimates_are_within_five_percent(
    spark, data_dir, workspace
):
    expected = run_reference_query(
        """
        SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, purchase_date)::DATE END AS period_start,
               count(*) AS line_count, count(DISTINCT customer_id) AS customers
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM dated_lines)
        WHERE customer_id IS NOT NULL GROUP BY 1, 2
        """,
        data_dir,
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_distinct_customers(
            spark, data_dir, workspace.path
        ).collect()
    }
    assert len(actual) == len(expected)
    for grain, start, line_count, customers in expected:
        assert actual[grain, start].line_count == line_count
        assert abs(actual[grain, start].customers_estimate - customers) <= max(
            2, 0.05 * customers
        )
    assert (
        workspace.tables.read("daily_customer_sketches")
        .filter("length(customers) > 40000")
        .isEmpty()
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT category, list_sort(list(usd_price)) AS prices FROM sales_lines WHERE usd_price IS NOT NULL GROUP BY 1
    """
    prices_by_category = dict(run_reference_query(query, data_dir))
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        (category, percentile)
        for category in prices_by_category
        for percentile in (1, 25, 50, 75, 99)
    }
    for category, percentile, line_count, estimate in actual:
        prices = prices_by_category[category]
        assert line_count == len(prices) and estimate in prices
        assert (
            bisect.bisect_left(prices, estimate)
            <= (percentile / 100 + 0.005) * line_count + 1
        )
        assert (
            bisect.bisect_right(prices, estimate)
            >= (percentile / 100 - 0.005) * line_count - 1
        )


def test_heavy_hitters_include_all_keys_above_one_percent_and_none_well_below(
    spark, data_dir
):
    query = """
        SELECT name, key, count(*) AS n FROM raw_orders UNPIVOT (key FOR name IN (customer_id, product_id)) GROUP BY ALL
    """
    exact_counts = {
        (name, key): count for name, key, count in run_reference_query(query, data_dir)
    }
    ((total,),) = run_reference_query("SELECT count(*) AS n FROM raw_orders", data_dir)
    actual = {
        row[:2]: row for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, row in actual.items():
        assert exact_counts[key] >= 0.008 * total and row.total_rows == total
        assert abs(row.rows_estimate - exact_counts[key]) <= 0.002 * total
