"""Tests for streaming behaviour across micro-batches: late data, restarts and batch replays."""

from collections import Counter
from datetime import date

import pytest

from salesmill.sources.files import watch_folder
from salesmill.sources.tables import TABLE_SCHEMAS
from salesmill.streaming.batches import UpsertTable
from salesmill.streaming.workbooks import (
    get_current_customers_table,
    ingest_workbooks,
    maintain_customers,
    stream_workbook_ingest,
)
from tests.builders import build_file_row, workbook
from tests.support import create_df, collect_row_counts


@pytest.fixture
def inbox(workspace):
    return workspace.stream("test")[0]


@pytest.fixture
def store(workspace):
    return workspace.stream("test")[1]


def deliver(inbox, table_name, *rows):
    create_df(inbox.spark, TABLE_SCHEMAS[table_name], rows).write.mode(
        "append"
    ).parquet(inbox.folder / table_name)


def line(order_id, purchase_ts="2024-01-01", price="5"):
    return order_id, "c", purchase_ts, "p", "USD", price, price, "web"


def test_late_arriving_workbook_does_not_overwrite_newer_records(spark, inbox, store):
    geo_lookup, snapshot = (
        create_df(spark, TABLE_SCHEMAS[name], [])
        for name in ("raw_geo_lookup", "db_customers")
    )
    for name, hours, ids in [("newer", 2, ["1", None]), ("older", 1, ["1", "2"])]:
        content = workbook([["id", "marketing_channel"], *[[key, name] for key in ids]])
        valid_file = build_file_row(f"customers/{name}", content, hours)
        corrupt_file = build_file_row(f"customers/{name}, empty", b"")
        deliver(inbox, "workbook_files", valid_file, corrupt_file)
        maintain_customers(
            inbox.stream("workbook_files"), geo_lookup, snapshot, store
        ).awaitTermination()

    customers = (
        get_current_customers_table(store)
        .read()
        .select("customer_id", "marketing_channel")
    )
    assert collect_row_counts(customers) == Counter([("1", "newer"), ("2", "older")])
    assert (
        store.read("rejected_rows").count(),
        store.read("unreadable_files").count(),
    ) == (1, 2)


def test_running_stream_ingests_new_workbooks_from_folder(spark, store, tmp_path):
    folder = tmp_path / "workbooks"
    (folder / "products").mkdir(parents=True)
    query = ingest_workbooks(
        watch_folder(spark, str(folder), "xlsx"), store, interval="100 milliseconds"
    )
    try:
        for name in ("first", "old town"):
            (tmp_path / "upload").write_bytes(workbook([["product_id"], [name]]))
            (tmp_path / "upload").rename(folder / "products" / f"{name}.xlsx")
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    products = store.read("products").select("product_id", "file_stem")
    assert collect_row_counts(products) == Counter(
        [("first", "products/first"), ("old town", "products/old town")]
    )


def test_upserts_are_compacted_when_max_layers_is_exceeded(spark, store):
    table = UpsertTable(store, "stock", key=["id"], precedence=["seen"], max_layers=1)
    for batch_id, rows in enumerate([[(1, 5), (2, 5)], [(1, 4), (2, 6)], [(3, 1)]]):
        table.upsert(create_df(spark, "id int, seen int", rows), batch_id)
    assert (
        collect_row_counts(store.read("stock"))
        == collect_row_counts(table.read())
        == Counter([(1, 5), (2, 6), (3, 1)])
    )
