"""Tests for the core physical plans when no table is small enough to broadcast."""

import re

import pytest

from salesmill.audits.loads import check_load_rules
from salesmill.plans.star import build_orders, build_tables
from salesmill.reports.dashboards import dashboard_figures, build_enriched_lines
from salesmill.reports.estimates import approx_heavy_keys
from salesmill.reports.marts import denormalize_order_lines, sales_cube
from salesmill.sales import dated_lines
from salesmill.sources.files import list_folder
from salesmill.sources.tables import read_sources, read_table
from tests.support import get_final_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_core_plans_avoid_python_udfs_single_partitions_cross_joins_and_broadcasts(
    spark, odd_shop
):
    sources = read_sources(spark, odd_shop)
    for df in [
        *build_tables(sources, match_nulls=True).values(),
        denormalize_order_lines(sources),
    ]:
        assert not re.search(
            "Python|InArrow|SinglePartition|Cartesian|Broadcast", get_final_plan(df)
        )


def test_dated_lines_prunes_status_scan_to_two_columns(spark, odd_shop):
    plan = get_final_plan(
        dated_lines(read_sources(spark, odd_shop)).select("purchase_date")
    )
    assert (
        "PushedFilters: [IsNotNull(order_id)], ReadSchema: struct<order_id:string,purchase_ts:string>"
        in plan
    )


def test_null_key_filters_are_pushed_down_to_scans(spark, odd_shop):
    sources = read_sources(spark, odd_shop)
    assert "PushedFilters: [IsNotNull(order_id)]" in get_final_plan(
        build_orders(sources)
    )
    assert "PushedFilters: [IsNotNull(id)]" in get_final_plan(dated_lines(sources))


def test_dry_run_detects_hot_keys_only_once(spark, odd_shop, monkeypatch):
    calls = []
    monkeypatch.setattr(
        "salesmill.plans.star.find_hot_keys", lambda *args: calls.append(args)
    )
    check_load_rules(spark, odd_shop)
    assert len(calls) == 1


def test_sketches_are_merged_in_two_stages(spark, odd_shop):
    assert get_final_plan(approx_heavy_keys(spark, odd_shop)).count("Exchange") == 2


def test_dashboard_partition_count_scales_with_row_count(spark, odd_shop, monkeypatch):
    lines = build_enriched_lines(
        *[
            read_table(spark, odd_shop, f"db_{name}")
            for name in ("orders", "customers", "products")
        ]
    )
    num_groups = 9 * lines.count()
    num_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        "salesmill.session.GROUPS_PER_TASK",
        num_groups / (num_tasks - 0.5),
        raising=False,
    )
    shuffle_keys = re.findall(
        rf"hashpartitioning\((\w+)#\d+, {num_tasks}\)",
        get_final_plan(dashboard_figures(lines)),
    )
    assert shuffle_keys == ["order_id", "customer_id"]


def test_dashboard_shuffles_by_tile_only_for_final_aggregation(spark, odd_shop):
    db_tables = [
        read_table(spark, odd_shop, f"db_{name}")
        for name in ("orders", "customers", "products")
    ]
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        get_final_plan(dashboard_figures(build_enriched_lines(*db_tables))),
    )
    assert [re.sub(r"#\d+", "", key) for key in shuffle_keys if "tile" in key] == [
        "dashboard, tile, label"
    ]


def test_sales_cube_partition_count_scales_with_row_count(spark, odd_shop, monkeypatch):
    num_groups = 8 * read_table(spark, odd_shop, "raw_orders").count()
    num_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        "salesmill.session.GROUPS_PER_TASK",
        num_groups / (num_tasks - 0.5),
        raising=False,
    )
    monkeypatch.setattr("salesmill.sinks.store.Store.save", lambda store, name, df: df)
    assert re.search(
        rf"hashpartitioning\(order_id#\d+, {num_tasks}\)",
        get_final_plan(sales_cube(spark, odd_shop)),
    )


def test_finding_unstaged_workbooks_does_not_read_file_contents(
    spark, tmp_path, workspace
):
    workspace.staging.folder.create_text("Products.csv", "never read")
    (tmp_path / "Orders.xlsx").write_bytes(b"never read")
    missing = workspace.staging.missing(list_folder(spark, str(tmp_path), "xlsx"))
    assert not re.search("FileScan|InArrow|file_bytes", get_final_plan(missing))
    assert [row.file_stem for row in missing.collect()] == ["Orders"]
