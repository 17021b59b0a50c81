"""Test the CLI using a local folder of five workbooks."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from salesmill.cli import main
from salesmill.schemas import SOURCE_COLUMNS
from tests.builders import workbook
from tests.support import collect_row_counts

SHEETS = {
    "Orders": [["o1", 7, "ignored", "p1", "EUR", 9.005, 10, "web"]] * 2,
    "Order_Status": [["o1", date(2024, 5, 1)]],
    "Customers": [[7, "search", "phone", "NA", date(2020, 1, 1)]],
    "Geo_lookup": [["NA", "SOUTH", "NAD"]],
    "Products": [["p1", "Lamp", "Lights", None, 12]],
}
EXPECTED_ORDER = (
    "o1",
    "7",
    "p1",
    "EUR",
    Decimal("9.01"),
    Decimal(10),
    "web",
    "2024-05-01",
    None,
    None,
    None,
)


@pytest.fixture
def load_options(tmp_path, workspace):
    folder = tmp_path / "workbooks"
    folder.mkdir()
    for name, rows in SHEETS.items():
        (folder / f"{name}.xlsx").write_bytes(
            workbook([SOURCE_COLUMNS[name.lower()], *rows])
        )
    return ["--workbooks", str(folder), "--workspace", workspace.path]


@pytest.mark.parametrize("way", [[], ["--direct"], ["--keep-existing"]])
def test_extract(spark, load_options, workspace, way):
    main(["extract", *load_options, "--namespace", "shop", *way])
    assert (
        spark.table("shop.orders").inputFiles()
        == workspace.extract.read("orders").inputFiles()
    )
    assert collect_row_counts(spark.table("shop.orders")) == Counter([EXPECTED_ORDER])
    assert workspace.extract.read("customers").first().region == "SOUTH"


def test_extract_exits_when_folder_has_no_known_sources(tmp_path, workspace, caplog):
    (tmp_path / "Orders 2024.XLSX").write_bytes(workbook([["id"]]))
    with pytest.raises(SystemExit, match="no workbooks"):
        main(["extract", "--workbooks", str(tmp_path), "--workspace", workspace.path])
    assert "1 workbooks are not loaded" in caplog.text


def test_restage_skips_unchanged_workbooks(load_options, workspace):
    main(["restage", *load_options])
    main(["restage", *load_options])
    assert workspace.staging.log().count() == len(SHEETS)


def test_ingest_processes_each_workbook_once(load_options, workspace):
    main(["ingest", *load_options])
    main(["ingest", *load_options])
    _, store = workspace.stream("ingest")
    assert collect_row_counts(
        store.read("products").select("product_id", "file_stem")
    ) == Counter([("p1", "Products")])


def test_superseded_versions_are_listed(spark, workspace, capsys):
    workspace.tables.save("numbers", spark.range(1))
    workspace.tables.save("numbers", spark.range(2))
    main(["superseded", workspace.tables.folder.path])
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 1


def test_report_runs_on_data_folder_built_from_workbooks(spark, load_options, tmp_path):
    data_dir = str(tmp_path / "data")
    result_dir = str(tmp_path / "result")
    main(["data-folder", *load_options, "--data", data_dir])
    main(["run", "monthly_sales_trend", "--data", data_dir, "--result", result_dir])
    assert collect_row_counts(
        spark.read.parquet(result_dir).select("purchase_month", "revenue")
    ) == Counter([(date(2024, 5, 1), 10)])


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert any(
        line.startswith("star_orders") and "orders.csv" in line
        for line in capsys.readouterr().out.splitlines()
    )
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "unknown", "--data", "anywhere"])
