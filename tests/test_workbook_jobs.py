"""Compare file-reading jobs with a brute-force reference, since they cannot be expressed in SQL."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salesmill.audits.lineage import orders_lineage
from salesmill.audits.workbooks import (
    resent_workbook_rows,
    staging_drift,
    workbook_column_types,
    workbook_header_audit,
)
from salesmill.plans import extract
from salesmill.schemas import DATABASE_TABLES, SOURCE_COLUMNS
from salesmill.streaming.workbooks import stream_customer_upsert, stream_workbook_ingest
from tests import brute_force
from tests.support import (
    assert_same_rows,
    nulls_first,
    records,
    get_shared_data_dir,
    collect_row_counts,
)


@pytest.fixture(params=["odd", "shared"])
def data_dir(request, odd_shop):
    return odd_shop if request.param == "odd" else get_shared_data_dir("sf0.01")


@pytest.fixture
def workbooks(data_dir):
    return brute_force.files(data_dir, "workbook_files")


@pytest.fixture
def staged(data_dir):
    return brute_force.files(data_dir, "staged_csv_files")


def count_row_changes(old, new):
    before, after = (
        Counter(tuple(row.values()) for row in file.rows()) if file else Counter()
        for file in (old, new)
    )
    return (after - before).total(), (before - after).total()


def test_header_audit(spark, data_dir, workbooks):
    def audit_header(file):
        if file.header is None:
            return "unreadable", None, None
        declared = SOURCE_COLUMNS.get(file.source, ())
        actual = tuple(
            header.strip(" ").lower() for _, header in sorted(file.header.items())
        )
        missing = tuple(name for name in declared if name not in actual)
        extra = tuple(name for name in actual if name not in declared)
        statuses = {
            "missing_columns": missing,
            "extra_columns": extra,
            "reordered": actual != declared,
            "ok": True,
        }
        return (
            next(status for status, applies in statuses.items() if applies),
            missing,
            extra,
        )

    expected = Counter(
        (file.stem, file.source, *audit_header(file)) for file in workbooks.values()
    )
    assert collect_row_counts(workbook_header_audit(spark, data_dir)) == expected


def test_column_types(spark, data_dir, workbooks):
    type_counts = defaultdict(Counter)
    for file in workbooks.values():
        for column, header in (file.header or {}).items():
            cells = [row[column] for row in file.cells.values() if column in row]
            type_counts[file.source, header.strip(" ").lower()].update(
                cell_type for _, cell_type in cells
            )

    expected = Counter()
    for column, counts in type_counts.items():
        observed_types = list(counts.keys() - {"missing"}) or ["empty"]
        cells = [
            counts[cell_type]
            for cell_type in ("date", "number", "boolean", "missing", "text")
        ]
        expected[
            *column, *cells, "mixed" if len(observed_types) > 1 else observed_types[0]
        ] += 1
    assert collect_row_counts(workbook_column_types(spark, data_dir)) == expected


def test_resent_rows(spark, data_dir, workbooks):
    seen, expected = set(), Counter()
    for file in sorted(
        workbooks.values(), key=lambda file: (file.modified_at, file.stem)
    ):
        rows = [(file.source, *row.values()) for row in file.rows()]
        duplicate_count = len(rows) - len(set(rows))
        resent_count = len(seen.intersection(rows))
        if duplicate_count or resent_count:
            expected[
                file.stem, file.source, len(rows), duplicate_count, resent_count
            ] += 1
        seen.update(rows)
    assert collect_row_counts(resent_workbook_rows(spark, data_dir)) == expected


def test_staging_drift(spark, data_dir, workbooks, staged):
    def compute_drift(staged_csv, file):
        if file is None or file.header is None:
            return "workbook_unreadable" if file else "workbook_gone", None, None
        return (
            "outdated" if staged_csv.modified_at < file.modified_at else "edited"
        ), *count_row_changes(staged_csv, file)

    entries = [
        (stem, staged_csv.source, *compute_drift(staged_csv, workbooks.get(stem)))
        for stem, staged_csv in staged.items()
    ]
    assert collect_row_counts(staging_drift(spark, data_dir)) == Counter(
        entry for entry in entries if entry[3:] != (0, 0)
    )


def test_workbooks_to_extract(spark, data_dir, workbooks, staged, workspace):
    expected = brute_force.expected_extract_rows(
        brute_force.trim_tables(brute_force.build(workbooks | staged, lenient=False))
    )
    assert_same_rows(
        extract.workbooks_to_extract(spark, data_dir, workspace.path), expected
    )

    unreadable = {
        stem for stem, file in (workbooks | staged).items() if file.header is None
    }
    assert {
        row.file_stem for row in workspace.quarantine.read("workbooks").collect()
    } == unreadable


def test_workbooks_to_extract_direct(spark, data_dir, workbooks):
    expected = brute_force.expected_extract_rows(
        brute_force.build(workbooks, lenient=True)
    )
    assert_same_rows(extract.workbooks_to_extract_direct(spark, data_dir), expected)


def test_orders_lineage(spark, data_dir, workbooks):
    def build_lineage(source):
        occurrences = defaultdict(list)
        for file in workbooks.values():
            for row_number, row in (
                zip(sorted(file.cells), file.rows()) if file.source == source else ()
            ):
                occurrences[tuple(row.values())].append((file.stem, row_number))
        return {
            row: (min(locations), (len(locations), tuple(sorted(dict(locations)))))
            for row, locations in occurrences.items()
        }

    statuses, expected = defaultdict(list), Counter()
    for (order_id, purchase_ts, *_), (origin, copies) in build_lineage(
        "order_status"
    ).items():
        statuses[order_id] += [(origin, purchase_ts, copies)] * (order_id is not None)
    for (order_id, customer_id, _, product_id, _, _, price, _), (
        origin,
        copies,
    ) in build_lineage("orders").items():
        for status_origin, purchase_ts, status_copies in statuses[order_id] or [
            ((None, None), None, (None, None))
        ]:
            line = (
                order_id,
                customer_id,
                product_id,
                brute_force.money(price),
                purchase_ts,
            )
            expected[*origin, *status_origin, *line, *copies, *status_copies] += 1
    assert collect_row_counts(orders_lineage(spark, data_dir)) == expected


def test_stream_workbook_ingest(spark, data_dir, workbooks):
    expected = Counter()
    for source in {file.source for file in workbooks.values()}:
        source_files = [file for file in workbooks.values() if file.source == source]
        unreadable_count = sum(file.header is None for file in source_files)
        rows = [tuple(row.values()) for file in source_files for row in file.rows()]
        expected[
            source,
            len(source_files) - unreadable_count,
            unreadable_count,
            len(rows),
            len(set(rows)),
        ] += 1
    assert collect_row_counts(stream_workbook_ingest(spark, data_dir)) == expected


def test_stream_customer_upsert(spark, data_dir, workbooks):
    geo_lookup, snapshot = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("raw_geo_lookup", "db_customers")
    )
    geo_by_country = {
        row["country"]: row
        for row in sorted(geo_lookup, key=lambda row: nulls_first(row.values()))
    } | {None: {}}
    customers = {row["customer_id"]: row for row in snapshot}
    for file in sorted(
        workbooks.values(), key=lambda file: (file.modified_at, file.stem)
    ):
        for row in file.rows() if file.source == "customers" else []:
            lineage = {"customer_id": row["id"], "file_stem": file.stem}
            customers[row["id"]] = (
                row | geo_by_country.get(row["country_code"], {}) | lineage
            )

    columns = [*DATABASE_TABLES["customers"].columns, "file_stem"]
    expected = [
        {column: row.get(column) for column in columns}
        for key, row in customers.items()
        if key is not None
    ]
    assert_same_rows(stream_customer_upsert(spark, data_dir), expected)
