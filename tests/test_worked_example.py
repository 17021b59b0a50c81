"""Compare audits and reports with hand-calculated results on a small sample dataset."""

from datetime import date
from decimal import Decimal
from pathlib import PurePosixPath

import pytest

from salesmill.cli import find_jobs
from tests.builders import write_data_folder

JOBS = find_jobs()
JANUARY = date(2024, 1, 1)
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)

SOURCES = {
    "raw_geo_lookup": [("US", "NORTH", "USD"), ("DE", "EU", "EUR")],
    "raw_products": [
        ("p1", "Lamp", "Lights", None, "10"),
        ("p2", "Desk", "Desks", None, "12.5"),
    ],
    "raw_customers": [
        ("c1", "search", "web", "US", "2020-01-01"),
        ("c2", "email", "app", "DE", "2020-02-01"),
        ("c2", "ads", "app", "DE", "2020-02-01"),
        ("c3", "search", "web", "us", "N/A"),
    ],
    "raw_orders": [
        ("o1", "c1", "2024-01-30", "p1", "USD", "10", "10", "web"),
        ("o1", "c1", "2024-01-30", "p1", "USD", "10", "10", "web"),
        ("o1", "c1", "2024-01-30", "p2", "USD", "30", "30", "web"),
        ("o2", "c1", "2024-01-30", "p1", "USD", "10", "10", "Web"),
        ("o3", "c2", "2024-01-31", "p1", "EUR", "2000", "1000", "web"),
        ("o4", "c2", "2024-03-01", "p2", "EUR", "40", "$20", "app"),
        ("o5", "c9", None, "p1", "USD", "5", "5", "app"),
    ],
    "raw_order_status": [
        ("o1", "2024-01-30 10:00:00", None, None, None),
        (
            "o1",
            "2024-01-30 10:00:00",
            "2024-01-31 10:00:00",
            "2024-02-01 10:00:00",
            None,
        ),
        ("o2", "2024-01-30 10:05:00", "2024-01-30 22:05:00", None, "2024-02-01"),
        ("o3", "2024-01-31", "pending", None, None),
        ("o4", "2024-02-01", "2024-01-31", None, None),
        ("o8", None, None, None, None),
    ],
}

# Expected rows per job. Each key is a job name, optionally followed by a SQL filter on its output.
EXPECTED = {
    "check_load_rules violations > 0": [
        ("orders", "usd_price", "money", 1, 8),
        ("products", "price_usd", "whole", 1, 2),
    ],
    "check_primary_keys": [("customers", "c2", 2, ["marketing_channel"])],
    "column_profile column_name = 'created_on'": [
        ("raw_customers", "created_on", 4, 0, 1, 0, 3, 10, "2020-02-01", 2)
    ],
    "customer_variant_differences": [
        ("c3", "search", "web", "N/A", None, None, None, 1, 0),
        ("c3", "search", "web", None, None, None, None, 0, 1),
    ],
    "double_submitted_orders": [("o2", "c1", "p1", "o1", 300)],
    "fill_missing_usd_prices": [("o4", "p2", "EUR", 40, FEBRUARY, JAN_31, 20)],
    "implied_exchange_rates": [
        ("USD", JANUARY, 3, 1, 1, 1, 0),
        ("EUR", JANUARY, 1, 2, 2, 2, 0),
    ],
    "implausible_prices": [("o3", "p1", 1000, 10, "decimal_point_missing")],
    "label_variants": [
        ("orders", "purchase_platform", "Web", 1, "web"),
        ("customers", "country_code", "us", 1, "US"),
    ],
    "load_reconciliation": [
        ("orders", 7, 1, 1, 2, 0, 8),
        ("customers", 4, 0, 1, 0, 0, 4),
        ("products", 2, 0, 0, 0, 1, 1),
    ],
    "order_timeline_check": [
        ("o3", "invalid_time", 1),
        ("o4", "ship_before_purchase", 1),
        ("o4", "purchase_conflict", 1),
    ],
    "orphan_keys": [
        ("order_customer", "c9", 1, False),
        ("order_status", "o5", 1, False),
        ("status_order", "o8", 1, False),
        ("customer_country", "us", 1, True),
    ],
    "status_fanout_report": [("o1", 2, 2, 2, 40)],
    "table_preview table_name = 'raw_geo_lookup'": [
        ("raw_geo_lookup", 1, ["DE", "EU", "EUR"]),
        ("raw_geo_lookup", 2, ["US", "NORTH", "USD"]),
    ],
    "table_profile column_name = 'usd_price'": [
        ("orders", "usd_price", 6, "decimal(10,2)", 8, 11, 1)
    ],
    "cohort_retention": [(JANUARY, 0, 2, 2, 1, 1050), (JANUARY, 1, 2, 1, 0.5, 0)],
    "customer_rfm_scores": [("c1", 2, 2, 50, 1, 1, 1), ("c2", 0, 2, 1000, 3, 1, 3)],
    "fulfilment_times": [
        ("NORTH", JANUARY, "ship", 2, 18, 18, 23.4),
        ("NORTH", JANUARY, "deliver", 1, 48, 48, 48),
    ],
    "marketing_channel_performance": [
        ("search", "web", 2, 1, 1, 50, 25),
        ("ads", "app", 1, 1, 1, 1000, 1000),
    ],
    "monthly_sales_trend": [
        (JANUARY, 4, 3, 2, 1050, 350, None, None),
        (FEBRUARY, 1, 1, 1, 0, 0, -1, None),
    ],
    "monthly_net_revenue": [(JANUARY, 1050, 0, 1050), (FEBRUARY, 0, 10, -10)],
    "open_order_backlog": [(JAN_30, 1, 1), (JAN_31, 1, 2), (FEBRUARY, 1, 1)],
    "product_performance": [
        ("p1", 4, 1025, 0.25, 10, 25.625, 1025 / 1055),
        ("p2", 2, 30, 0, None, None, 1),
    ],
    "rolling_sales": [
        (JAN_30, 50, 50, 50, 1),
        (JAN_31, 1000, 1050, 1050, 2),
        (FEBRUARY, 0, 1050, 1050, 2),
    ],
    "sales_cube rolled_up IN (13, 15)": [
        (13, None, None, "Lights", None, 4, 4, 1025),
        (13, None, None, "Desks", None, 2, 2, 30),
        (15, None, None, None, None, 6, 5, 1055),
    ],
    "top_products_by_region": [
        ("NORTH", 2024, 1, "p2", 1, 30, 0.6),
        ("NORTH", 2024, 2, "p1", 2, 20, 0.4),
        ("EU", 2024, 1, "p1", 1, 1000, 1),
        ("EU", 2024, 2, "p2", 1, 0, 0),
    ],
    "dimensional_model_publish dimension != 'product'": [
        ("customer", 0, None, True, None, 0, 0),
        ("customer", 1, "c1", False, "NORTH", 3, 50),
        ("customer", 2, "c2", False, "EU", 2, 1000),
        ("customer", 3, "c3", False, None, 0, 0),
        ("customer", 4, "c9", True, None, 1, 5),
        ("day", 0, None, True, None, 1, 5),
        ("day", 1, "2024-01-30", False, "2024-01", 3, 50),
        ("day", 2, "2024-01-31", False, "2024-01", 1, 1000),
        ("day", 3, "2024-02-01", False, "2024-02", 1, 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("tiny_shop"), **SOURCES)


def plain(rows):
    """Normalize rows for comparison by converting numbers to rounded floats and sorting."""
    numeric_types = (int, float, Decimal)
    return sorted(
        (
            [round(float(v), 9) if isinstance(v, numeric_types) else v for v in row]
            for row in rows
        ),
        key=str,
    )


@pytest.mark.parametrize("case", EXPECTED)
def test_job_output_matches_expected_rows(spark, shop, case):
    job_name, _, condition = case.partition(" ")
    assert plain(
        JOBS[job_name](spark, shop).filter(condition or "true").collect()
    ) == plain(EXPECTED[case])


def test_only_product_with_invalid_price_is_rejected(spark, shop):
    rejects = JOBS["extract_rejects"](spark, shop).select(
        "table_name", "product_id", "reject_reason"
    )
    assert rejects.collect() == [("products", "p2", "price_usd: whole")]


def test_wide_table_is_partitioned_by_month_with_null_dates_in_default_partition(
    spark, shop
):
    lines = (
        JOBS["wide_sales_table"](spark, shop)
        .selectExpr("order_id", "region", "input_file_name()")
        .collect()
    )
    assert sorted(
        (order_id, region, PurePosixPath(file).parent.name)
        for order_id, region, file in lines
    ) == [
        ("o1", "NORTH", "purchase_month=2024-01-01"),
        ("o1", "NORTH", "purchase_month=2024-01-01"),
        ("o2", "NORTH", "purchase_month=2024-01-01"),
        ("o3", "EU", "purchase_month=2024-01-01"),
        ("o4", "EU", "purchase_month=2024-02-01"),
        ("o5", None, "purchase_month=__HIVE_DEFAULT_PARTITION__"),
    ]


def test_dashboard_removes_join_fanout_but_keeps_repeated_lines_and_lines_with_distinct_timestamps(
    spark, tmp_path
):
    def build_order_row(order_id, product_id, price, ship_ts):
        return (
            order_id,
            "c1",
            product_id,
            "USD",
            Decimal(price),
            Decimal(price),
            "web",
            "2024-01-30",
            ship_ts,
            None,
            None,
        )

    fanout_rows = [
        build_order_row("a", "p1", 10, ship_ts) for ship_ts in (None, "2024-01-31")
    ] * 2
    distinct_timestamp_rows = [
        build_order_row("b", "p1", 100, "2024-01-31"),
        build_order_row("b", "p2", 1000, None),
    ]
    rows = [
        (index, *row) for index, row in enumerate(fanout_rows + distinct_timestamp_rows)
    ]
    metrics = JOBS["dashboard_refresh"](
        spark, write_data_folder(tmp_path, db_orders=rows)
    )
    tiles = metrics.filter("tile IN ('overall', 'top_product')")
    assert sorted(
        tiles.select(
            "label", "line_count", "order_count", "customer_count", "revenue"
        ).collect()
    ) == [
        ("all", 4, 2, 1, 1120),
        ("p1", 3, 2, 1, 120),
        ("p2", 1, 1, 1, 1000),
    ]
