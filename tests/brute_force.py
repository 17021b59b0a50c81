"""Row-by-row reference implementation of the workbook loads in plain Python, sharing no logic with the package."""

from __future__ import annotations

import csv
import functools
import io
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from salesmill.schemas import DATABASE_TABLES, EXTRACT_TABLES, SOURCE_COLUMNS

NULL_MARKERS = {"N/A", "n/a", "#N/A", "NaN", "NULL", "null", "None"}

Table = list[dict]


@dataclass
class ParsedFile:
    """A parsed file. ``header`` is None if the file is unreadable; ``cells[row][column]`` is ``(text, cell_type)``."""

    stem: str
    source: str
    modified_at: datetime
    header: dict[int, str] | None
    cells: dict[int, dict[int, tuple[str, str]]]

    def rows(self) -> Table:
        positions = {}
        for column, title in sorted(self.header.items()) if self.header else []:
            positions.setdefault(title.strip(" ").lower(), column)
        return [
            {
                name: row.get(positions.get(name), [None])[0]
                for name in SOURCE_COLUMNS.get(self.source, ())
            }
            for _, row in sorted(self.cells.items())
        ]


@functools.cache
def files(data_dir: str, table: str) -> dict[str, ParsedFile]:
    parse = _parse_workbook_cells if table == "workbook_files" else _parse_csv_cells
    parsed = {}
    for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        stem, source, modified_at, content = row.values()
        try:
            cells = parse(content)
        except zipfile.BadZipFile:
            parsed[stem] = ParsedFile(stem, source, modified_at, None, {})
            continue
        header = {column: text for column, (text, _) in cells.pop(1, {}).items()}
        rows = {
            row_no: {column: row[column] for column in row if column in header}
            for row_no, row in cells.items()
        }
        parsed[stem] = ParsedFile(
            stem,
            source,
            modified_at,
            header,
            {row_no: row for row_no, row in rows.items() if row},
        )
    return dict(sorted(parsed.items()))


def money(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    if Decimal(text).copy_abs() >= Decimal("99999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def whole_number(text: str | None) -> int | None:
    is_int32 = (
        text is not None
        and re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
        and -(2**31) <= int(text) < 2**31
    )
    return int(text) if is_int32 else None


def valid_time(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def build(parsed_files: dict[str, ParsedFile], lenient: bool) -> dict[str, Table]:
    """Build the three tables in file order. ``lenient`` treats null markers as null and uses null-safe joins."""
    sources = {source: {} for source in SOURCE_COLUMNS}
    for file in parsed_files.values():
        for row in file.rows() if file.source in sources else []:
            row = {
                name: None if lenient and value in NULL_MARKERS else value
                for name, value in row.items()
            }
            sources[file.source].setdefault(tuple(row.values()), row)

    def left_join(left: str, left_key: str, right: str, right_key: str) -> Table:
        right_by_key = defaultdict(list)
        for row in sources[right].values():
            if lenient or row[right_key] is not None:
                right_by_key[row[right_key]].append(row)
        null_rows = [dict.fromkeys(SOURCE_COLUMNS[right])]
        return [
            row | match
            for row in sources[left].values()
            for match in right_by_key.get(row[left_key], null_rows)
        ]

    tables = {
        "orders": [
            row
            | {"order_id": row["id"]}
            | {column: money(row[column]) for column in ("local_price", "usd_price")}
            for row in left_join("orders", "id", "order_status", "order_id")
        ],
        "customers": [
            row | {"customer_id": row["id"]}
            for row in left_join("customers", "country_code", "geo_lookup", "country")
        ],
        "products": list(sources["products"].values()),
    }
    return {
        name: [_select_columns(row, EXTRACT_TABLES[name].columns) for row in rows]
        for name, rows in tables.items()
    }


def trim_tables(tables: dict[str, Table]) -> dict[str, Table]:
    def trim(value: object) -> object:
        value = (
            value.strip(bytes(range(33)).decode()) if isinstance(value, str) else value
        )
        return None if value in ("", "NULL") else value

    return {
        name: [{key: trim(value) for key, value in row.items()} for row in rows]
        for name, rows in tables.items()
    }


def expected_extract_rows(tables: dict[str, Table]) -> Table:
    valid_tables = {
        name: [
            row
            for row in _filter_valid_rows(rows)
            if all(len(str(value)) <= 255 for value in row.values())
        ]
        for name, rows in tables.items()
    }
    return _union_tables(valid_tables, EXTRACT_TABLES)


def expected_database_rows(tables: dict[str, Table], keep_last: bool) -> Table:
    db_tables = {
        "orders": [
            row | {"row_index": index}
            for index, row in enumerate(_filter_valid_rows(tables["orders"]))
        ]
    }
    for name, key in [("customers", "customer_id"), ("products", "product_id")]:
        rows = _filter_valid_rows(tables[name])
        key_counts = Counter(row[key] for row in rows)
        db_tables[name] = list(
            {
                row[key]: row for row in rows if keep_last or key_counts[row[key]] == 1
            }.values()
        )
    return _union_tables(db_tables, DATABASE_TABLES)


def _filter_valid_rows(rows: Table) -> Table:
    valid_rows = []
    for row in rows:
        price = row.get("price_usd")
        has_ids = all(
            value is not None for name, value in row.items() if name.endswith("_id")
        )
        if has_ids and (price is None or whole_number(price) is not None):
            valid_rows.append(row | {"price_usd": whole_number(price)})
    return valid_rows


def _union_tables(tables: dict[str, Table], specs: dict) -> Table:
    columns = [column for spec in specs.values() for column in spec.columns]
    return [
        {"table_name": name} | _select_columns(row, columns)
        for name, rows in tables.items()
        for row in rows
    ]


def _select_columns(row: dict, columns: list[str]) -> dict:
    return {column: row.get(column) for column in columns}


def _parse_csv_cells(content: bytes) -> dict:
    records = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    return {
        row_no: {
            column: (text, "text")
            for column, text in enumerate(record, start=1)
            if text
        }
        for row_no, record in enumerate(records, start=1)
    }


def _parse_workbook_cells(content: bytes) -> dict:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    date_formats = {
        "14": "%Y-%m-%d",
        "22": "%Y-%m-%d %H:%M:%S",
        "164": "%Y-%m-%d %H:%M:%S",
    }

    cells = defaultdict(dict)
    for cell in find_elements(
        target[1:] if target.startswith("/") else f"xl/{target}", "c"
    ):
        raw_type = cell.getAttribute("t")
        text = get_text(cell, "v") + get_text(cell, "t")
        cell_type = "text"
        if not text:
            continue
        if raw_type == "s":
            text = shared_strings[int(text)]
        elif raw_type == "b":
            text = str(text == "1").upper()
            cell_type = "boolean"
        elif raw_type == "e":
            cell_type = "missing"
        elif raw_type in ("", "n"):
            cell_type = "number"
            if date_format := date_formats.get(
                format_ids[int(cell.getAttribute("s") or 0)]
            ):
                timestamp = datetime(1899, 12, 30) + timedelta(
                    days=float(text), seconds=0.5
                )
                text = timestamp.strftime(date_format)
                cell_type = "date"
        address = cell.getAttribute("r")
        if text:
            cells[int(address[1:])][ord(address[0]) - ord("A") + 1] = text, (
                "missing" if text in NULL_MARKERS else cell_type
            )
    return cells
