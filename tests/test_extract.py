from collections import Counter
from pathlib import Path

import pytest

from salesmill.filesystem import Folder
from salesmill.plans.exports import (
    customer_sample_extract,
    sample_sources,
    star_customers,
    star_orders,
    star_products,
)
from salesmill.plans.extract import (
    extract_publish,
    publish_csv,
    resume_extract,
    workbooks_to_extract,
)
from salesmill.plans.star import build_tables
from salesmill.schemas import EXTRACT_TABLES
from salesmill.sources.tables import read_sources, read_table
from salesmill.workspace import Workspace
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    records,
    get_shared_data_dir,
    collect_row_counts,
)


def test_every_row_is_published_with_declared_schema_or_quarantined(
    spark, odd_shop, workspace
):
    extract_publish(spark, odd_shop, workspace.path)
    for name, input_df in build_tables(read_sources(spark, odd_shop)).items():
        published = workspace.extract.read(name)
        quarantined = workspace.quarantine.read(name)
        assert published.dtypes == [
            (field.name, field.type) for field in EXTRACT_TABLES[name].fields
        ]
        assert (
            published.count() + quarantined.filter("reject_reason != ''").count()
            == input_df.count()
        )


def read_extract_parquet(workspace, name):
    return workspace.spark.read.parquet(
        f"{workspace.path}/extract/{name}", recursiveFileLookup=True
    )


def test_resume_keeps_committed_tables_and_removes_uncommitted_files(
    spark, odd_shop, workspace
):
    def list_files_by_table():
        return {
            name: set(read_extract_parquet(workspace, name).inputFiles())
            for name in extract.names()
        }

    extract = workspace.extract
    sources = read_sources(spark, odd_shop)
    extract.publish({"customers": read_table(spark, odd_shop, "db_customers")})
    read_table(spark, odd_shop, "db_orders").write.parquet(extract.folder / "orders")
    committed_files = list_files_by_table()
    uncommitted_files = set(read_extract_parquet(workspace, "orders").inputFiles())

    outcomes = {
        row.table_name: row.outcome
        for row in resume_extract(sources, workspace).collect()
    }
    final_files = list_files_by_table()
    assert outcomes == {"orders": "written", "customers": "kept", "products": "written"}
    assert (
        final_files["customers"] == committed_files["customers"]
        and not uncommitted_files & final_files["orders"]
    )

    assert {row.outcome for row in resume_extract(sources, workspace).collect()} == {
        "kept"
    }
    assert list_files_by_table() == final_files


def test_direct_parquet_read_returns_only_last_successful_load(spark, workspace):
    for num_rows in (3, 5):
        workspace.extract.publish(
            {"a": spark.range(num_rows), "b": spark.range(num_rows + 1)}
        )
    with pytest.raises(Exception, match="stopped"):
        workspace.extract.publish(
            {
                "a": spark.range(9),
                "b": spark.sql("SELECT bigint(raise_error('stopped')) id"),
            }
        )
    assert [read_extract_parquet(workspace, name).count() for name in "ab"] == [5, 6]
    assert len(workspace.extract.superseded()) == 2


def test_next_run_completes_directory_swap_interrupted_between_renames(
    spark, workspace, monkeypatch
):
    def exit_on_final_rename(folder, name, new_name, rename=Folder.rename):
        if new_name == "extract":
            raise SystemExit
        rename(folder, name, new_name)

    workspace.extract.publish({"a": spark.range(1)})
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "rename", exit_on_final_rename)
        workspace.extract.publish({"a": spark.range(2)})
    assert Workspace(spark, workspace.path).extract.read("a").count() == 2


def test_csv_is_loaded_by_column_position_and_invalid_rows_are_quarantined(
    spark, tmp_path, workspace
):
    csv_records = ["x,y,z,v,w", 'p1,"NULL", NULL,"",7', 'p2,null,"a\r\n""b""",,NULL']
    csv_records += ["NULL,a,b,c,1", "p3,a,b,c,1.5", "p4,short", "p5,a,b,c,1,long"]
    Path(tmp_path, "products.csv").write_text("\n".join(csv_records), newline="")
    publish_csv({"products": str(tmp_path / "products.csv")}, workspace)

    valid_rows = [
        ("p1", None, " NULL", None, 7),
        ("p2", "null", 'a\r\n"b"', None, None),
    ]
    assert collect_row_counts(workspace.extract.read("products")) == Counter(valid_rows)
    assert collect_row_counts(
        workspace.quarantine.read("products").select("product_id", "reject_reason")
    ) == Counter(
        [
            (None, "product_id: not_null"),
            ("p3", "price_usd: whole"),
            ("p4", "record: field_count"),
            ("p5", "record: field_count"),
        ]
    )


@pytest.mark.parametrize("rows", ["odd", "shared"])
def test_sample_contains_ten_percent_of_customers_with_all_related_rows(
    spark, odd_shop, workspace, rows
):
    data_dir = odd_shop if rows == "odd" else get_shared_data_dir("sf0.01")
    all_customers = run_duckdb_query(
        """
        SELECT id AS customer_id, count(*) AS customer_rows,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders) WHERE customer_id = c.id) AS order_lines,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_status)
                WHERE order_id IN (SELECT o.id FROM raw_orders o WHERE customer_id = c.id)) AS status_rows
        FROM (SELECT DISTINCT * FROM raw_customers) c WHERE id IS NOT NULL GROUP BY id
        """,
        data_dir,
    )
    sample = records(customer_sample_extract(spark, data_dir, workspace.path))
    sampled_ids = {row["customer_id"] for row in sample}
    assert (
        abs(len(sampled_ids) - len(all_customers) / 10)
        <= 1.5 * len(all_customers) ** 0.5 + 1
    )
    assert_same_rows(
        sample, [row for row in all_customers if row["customer_id"] in sampled_ids]
    )

    sold_product_ids = {
        row.product_id for row in workspace.tables.read("sample_orders").collect()
    } - {None}
    all_products = collect_row_counts(read_table(spark, data_dir, "raw_products"))
    assert collect_row_counts(workspace.tables.read("sample_products")) == Counter(
        row for row in all_products if row[0] in sold_product_ids
    )


def test_duplicates_and_row_order_do_not_affect_sample(spark, odd_shop):
    sources = read_sources(spark, odd_shop)
    baseline = sample_sources(sources, 0.5)
    shuffled = sample_sources(sources.map(lambda df: df.union(df).repartition(5)), 0.5)
    for name, baseline_df in baseline.items():
        assert collect_row_counts(baseline_df) and collect_row_counts(
            baseline_df
        ) == collect_row_counts(shuffled[name])
