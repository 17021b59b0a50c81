"""Test the workspace outputs and idempotency of the maintenance jobs."""

import logging
from collections import Counter

from salesmill.plans import maintenance
from salesmill.sources.tables import read_table
from tests.builders import write_data_folder
from tests.support import collect_row_counts


def test_product_upsert_is_idempotent(spark, odd_shop, workspace):
    first_run = maintenance.upsert_products(spark, odd_shop, workspace.path)
    second_run = maintenance.upsert_products(spark, odd_shop, workspace.path)
    assert collect_row_counts(workspace.tables.read("products")) == collect_row_counts(
        first_run.drop("action")
    )
    assert second_run.filter("action = 'inserted'").isEmpty()
    assert not workspace.quarantine.read("products").isEmpty()


def test_customer_history_merge_is_idempotent(spark, odd_shop, workspace):
    first_run = maintenance.customer_history_merge(spark, odd_shop, workspace.path)
    assert collect_row_counts(
        maintenance.customer_history_merge(spark, odd_shop, workspace.path)
    ) == collect_row_counts(first_run)


def test_content_based_sync_keeps_all_rows_on_rerun(spark, odd_shop, workspace, caplog):
    first_run_rows = collect_row_counts(
        maintenance.orders_stable_index_sync(spark, odd_shop, workspace.path).drop(
            "action"
        )
    )
    with caplog.at_level(logging.INFO, "salesmill"):
        second_run = maintenance.orders_stable_index_sync(
            spark, odd_shop, workspace.path
        )
    assert collect_row_counts(second_run) == Counter(
        (*row, "kept") for row in first_run_rows
    )
    assert f"orders: {len(first_run_rows)} kept, 0 inserted, 0 deleted" in caplog.text


def test_deleted_rows_are_reported(spark, odd_shop, workspace):
    remaining_count = maintenance.delete_missing_order_lines(
        spark, odd_shop, workspace.path
    ).count()
    (report,) = spark.read.json(f"{workspace.path}/reports").collect()
    assert (
        report.deleted
        == read_table(spark, odd_shop, "db_orders").count() - remaining_count
        > 0
    )


def test_reload_preserves_closed_months_and_overwrites_open_months(
    spark, tmp_path, workspace
):
    def build_order_row(index, purchase_ts):
        return (
            index,
            "o",
            "c",
            "p",
            None,
            None,
            None,
            None,
            purchase_ts,
            None,
            None,
            None,
        )

    data_dir = write_data_folder(
        tmp_path / "data",
        db_orders=[
            build_order_row(0, "2023-08-31"),
            build_order_row(1, "2023-09-01"),
            build_order_row(2, None),
        ],
        raw_orders=[
            (order, "c", None, "p", None, None, None, None)
            for order in ("closed", "open")
        ],
        raw_order_status=[
            ("closed", "2023-08-01", None, None, None),
            ("open", "2023-10-01", None, None, None),
        ],
    )
    first_run = maintenance.orders_month_reload(spark, data_dir, workspace.path)
    second_run = maintenance.orders_month_reload(spark, data_dir, workspace.path)
    assert collect_row_counts(second_run.select("order_id", "purchase_ts")) == Counter(
        [("o", "2023-08-31"), ("open", "2023-10-01")]
    )
    assert collect_row_counts(second_run) == collect_row_counts(first_run)
    (unchanged_file,) = set(first_run.inputFiles()) & set(second_run.inputFiles())
    assert "purchase_month=2023-08-01" in unchanged_file


def test_restatement_updates_monthly_summary_with_new_load(spark, odd_shop, workspace):
    restatement_df = maintenance.monthly_restatement(spark, odd_shop, workspace.path)
    expected = restatement_df.filter("new_rows > 0").select(
        "purchase_month", "new_rows", "new_revenue"
    )
    assert collect_row_counts(
        workspace.tables.read("monthly_sales")
    ) == collect_row_counts(expected)
