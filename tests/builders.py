"""Builders for small test workbooks, CSV files and data folders. All data is synthetic."""

from __future__ import annotations

import csv
import io
import random
import zipfile
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from salesmill.schemas import SOURCE_COLUMNS
from salesmill.sources.tables import TABLE_SCHEMAS

SAVED_AT = datetime(2025, 1, 10, tzinfo=UTC)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}


class RawCellXml(str):
    """Raw XML for a cell's attributes and content, such as ``t="e"><v>#REF!</v>``."""


def workbook(rows: Sequence[Sequence], **options) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first sheet, skipping None cells and empty rows."""
    rows_xml = "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{chr(ord("A") + column)}{row_no}" {_cell(value)}</c>'
            for column, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
        if row
    )
    return build_xlsx_package(rows_xml, **options)


def build_xlsx_package(
    rows_xml: str,
    shared: Sequence[str] = (),
    formats: Sequence[str] = (),
    properties: str = "",
) -> bytes:
    """Build an XLSX workbook from row XML. Style 1 is a date, 2 is a datetime, and ``formats`` start at 3."""
    formats_xml = "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode={quoteattr(code)}/>'
        for n, code in enumerate(formats)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>'
        for format_id in (0, 14, 22, *range(164, 164 + len(formats)))
    )
    parts = {
        "_rels/.rels": _links(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr {properties}/><sheets>'
        '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            looks=("styles", "styles.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts>'
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
        "xl/worksheets/sheet1.xml": _sheet(
            f'<row><c {_cell("id")}</c></row><row><c {_cell("a note")}</c></row>'
        ),
        "xl/worksheets/sheet2.xml": _sheet(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_csv_bytes(rows: Sequence[Sequence], **dialect) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def build_file_row(
    stem: str, content: bytes, hours: int = 0, source: str | None = None
) -> tuple:
    return (
        stem,
        source or stem.partition("/")[0],
        SAVED_AT + timedelta(hours=hours),
        content,
    )


def write_data_folder(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        fields = {
            column.strip("`"): _ARROW_TYPES[dtype]
            for column, dtype in map(str.split, schema.split(", "))
        }
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables from small pools of edge-case values to force duplicates and key collisions."""
    generator = _EdgeCaseGenerator(seed)
    row_counts = {
        "orders": 500,
        "order_status": 110,
        "customers": 45,
        "geo_lookup": 9,
        "products": 30,
    }
    tables = {
        f"raw_{source}": generator.rows(source, count)
        for source, count in row_counts.items()
    }
    return tables | generator.snapshot(tables) | generator.files()


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        order_ids = (
            ["o1"] * 30
            + [f"o{n}" for n in range(2, 60)]
            + ["O1", "o1 ", "", "NULL", None, None]
        )
        customer_ids = (
            ["1"] * 14
            + [str(n) for n in range(2, 24)]
            + ["1 ", " 1", "01", "", "N/A", "é", None]
        )
        product_ids = (
            ["P1"] * 8
            + [f"P{n}" for n in range(2, 12)]
            + ["p1", "P1 ", "", "😀", "\uff5e", None]
        )
        labels = [
            "web",
            "web",
            "web",
            "app",
            "app",
            "WEB",
            " web",
            "",
            " ",
            "NA",
            "n/a",
            "NULL",
            None,
        ]
        labels += [
            'say "hi", twice',
            "two\nlines",
            "a\r\nb",
            "\\N",
            "😀" * 255,
            "x" * 256,
        ]
        countries = ["NA", "NA", "FR", "FR", "DE", "fr", "ZZ", "null", "", None]
        prices = [
            "9.99",
            "9.99",
            "20",
            "20.00",
            "1.005",
            "40",
            "75.5",
            "310.10",
            " 7.5 ",
            "1e2",
            ".5",
            "-1.005",
            "0",
        ]
        prices += [
            "99999999.99",
            "99999999.995",
            "1,234.50",
            "$9",
            "NaN",
            "",
            "\t3",
            "٣",
            None,
        ]
        timestamps = [
            f"2023-{month:02d}-01 10:{minute:02d}:00"
            for month in (3, 8, 9)
            for minute in (0, 5, 10, 20, 31)
        ]
        timestamps += [
            "2023-03-12 02:30:00",
            "2023-08-31 23:59:59",
            "2023-11-05 01:30:00",
            "2024-02-29",
            "2024-03-01",
        ]
        timestamps += [
            "2024-11-12",
            "2023-02-29",
            "2023-09-01 24:00:00",
            "09/01/2023",
            "2023-9-1",
            "pending",
            None,
            None,
        ]
        sparse_ts = timestamps + [None] * 15
        currencies = ["USD", "USD", "USD", "EUR", "EUR", "usd", None]
        integer_prices = [
            "10",
            "25",
            "25",
            "+7",
            "-3",
            "0",
            " 40 ",
            "12.0",
            "2147483648",
            "None",
            "",
            None,
        ]
        self.pools = {
            "orders": [
                order_ids,
                customer_ids,
                timestamps,
                product_ids,
                currencies,
                prices,
                prices,
                labels,
            ],
            "order_status": [
                order_ids[27:] + ["o99"],
                timestamps,
                sparse_ts,
                sparse_ts,
                sparse_ts + [None] * 40,
            ],
            "customers": [
                customer_ids[10:] + ["77"],
                labels,
                labels,
                countries,
                timestamps,
            ],
            "geo_lookup": [countries, ["NA", "WEST", "EAST", None], currencies],
            "products": [
                product_ids[5:] + ["P77"],
                labels,
                labels,
                labels,
                integer_prices,
            ],
        }

    def rows(self, source: str, count: int) -> list[tuple]:
        rows = [
            tuple(map(self.random.choice, self.pools[source])) for _ in range(count)
        ]
        duplicates = self.random.sample(rows, count // 5)
        if source == "orders":
            duplicates += [
                (*row[:2], self.random.choice(self.pools[source][2]), *row[3:])
                for row in duplicates
            ]
        return rows + duplicates

    def snapshot(self, sources: dict[str, list]) -> dict[str, list]:
        """Generate a database snapshot that partially matches the transformed sources and has extra duplicates."""
        amounts = {
            "9.99": Decimal("9.99"),
            "20": Decimal(20),
            "20.00": Decimal(20),
            "40": Decimal(40),
        }
        timestamps_by_order = {
            order_id: rest for order_id, *rest in sources["raw_order_status"]
        }
        order_lines = [
            (
                order_id,
                customer_id,
                product_id,
                currency,
                amounts.get(local_price),
                amounts.get(usd_price),
                platform,
            )
            + tuple(timestamps_by_order.get(order_id, [None] * 4))
            for order_id, customer_id, _, product_id, currency, local_price, usd_price, platform in sources[
                "raw_orders"
            ]
            if None not in (order_id, customer_id, product_id)
        ]
        order_lines += [("withdrawn", *line[1:]) for line in order_lines[:20]]
        geo_lookup = {
            country: (country, *rest)
            for country, *rest in sources["raw_geo_lookup"]
            if country is not None
        }
        customers = {
            key: (
                key,
                channel,
                method,
                created,
                *geo_lookup.get(country_code, [None] * 3),
            )
            for key, channel, method, country_code, created in sources["raw_customers"][
                :30
            ]
            + [("2 ", *[None] * 4)]
        }
        products = {
            row[0]: (*row[:3], 25)
            for row in sources["raw_products"][:20] + [("gone", "it's gone", None)]
        }
        return {
            "db_orders": [
                (3 * index, *line)
                for index, line in enumerate(self.random.choices(order_lines, k=450))
            ],
            "db_customers": [row for key, row in customers.items() if key is not None],
            "db_products": [row for key, row in products.items() if key is not None],
        }

    def files(self) -> dict[str, list]:
        workbooks, staged_csvs = [], []
        for source in SOURCE_COLUMNS:
            duplicate_rows = self.rows(source, 3)
            for index, outlet in enumerate(
                ["mall", "old town", "gare-été", "_depot", "50%+1"]
            ):
                stem = f"{source}/{outlet}/export_{index}"
                sheet = self._sheet(source, duplicate_rows)
                workbooks.append(
                    build_file_row(
                        stem,
                        workbook([sheet[0], *map(self._typed, sheet[1:])]),
                        index // 2,
                    )
                )
                if index < 3:
                    quoting = csv.QUOTE_ALL if index else csv.QUOTE_MINIMAL
                    content = "\ufeff".encode() * (index == 1) + build_csv_bytes(
                        sheet[:-2] + sheet[1:2], quoting=quoting
                    )
                    staged_csvs.append(build_file_row(stem, content, hours=index - 1))
        valid_workbook = workbook([["id"], ["5"]])
        workbooks += [
            build_file_row("orders/header only", workbook([SOURCE_COLUMNS["orders"]])),
            build_file_row("orders/blank", workbook([])),
            build_file_row("customers/cut short", valid_workbook[:-40]),
            build_file_row(
                "customers/cut after staging", valid_workbook[:200], hours=5
            ),
            build_file_row(
                "elsewhere/late", valid_workbook, hours=9, source="customers"
            ),
            build_file_row(
                "returns/mall",
                workbook([["id", "Reason"], ["o1", "broken"], ["o2", None]]),
            ),
        ]
        staged_csvs += [
            build_file_row("customers/cut after staging", b"id\n6\n\n7,surplus"),
            build_file_row("customers/workbook gone", b"ID ,country_code\r\n8\r\n"),
            build_file_row("products/emptied", b""),
        ]
        return {"workbook_files": workbooks, "staged_csv_files": staged_csvs}

    def _sheet(self, source: str, duplicate_rows: list[tuple]) -> list[list]:
        """Generate a header and rows with random schema drift: reordered, uppercased, extra or missing columns."""
        count = {"orders": 25, "geo_lookup": 2}.get(source, 8)
        sheet = [
            list(row)
            for row in [
                SOURCE_COLUMNS[source],
                *self.rows(source, count),
                *duplicate_rows,
            ]
        ]
        schema_drift = self.random.choice(
            ["none", "none", "reversed", "shouted", "extra", "cut"]
        )
        if schema_drift == "reversed":
            sheet = [row[::-1] for row in sheet]
        if schema_drift == "shouted":
            sheet[0] = [f" {title.upper()}" for title in sheet[0]]
        if schema_drift == "extra":
            sheet = [row + [row[0] and "Checked"] for row in sheet] + [
                [None] * len(sheet[0]) + ["alone"]
            ]
        if schema_drift == "cut":
            sheet = [row[:-1] for row in sheet]
        return [*sheet[:3], [], *sheet[3:]]

    @staticmethod
    def _typed(row: list) -> list:
        typed_values = {
            "20": 20,
            "9.99": 9.99,
            "25": 25,
            "Checked": True,
            "n/a": RawCellXml('t="e"><v>#N/A</v>'),
        }
        typed_values |= {
            "2024-02-29": date(2024, 2, 29),
            "2023-08-31 23:59:59": datetime(2023, 8, 31, 23, 59, 59),
        }
        return [typed_values.get(value, value) for value in row]


def _cell(value: object) -> str:
    if isinstance(value, RawCellXml):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{value:d}</v>'
    if isinstance(value, datetime):
        return f's="2"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>'
    if isinstance(value, date):
        return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f't="inlineStr"><is><t xml:space="preserve">{text}</t></is>'
    return f"><v>{value}</v>"


def _sheet(rows_xml: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _links(**rels: tuple[str, str]) -> str:
    entries = [
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in rels.items()
    ]
    return f"<Relationships>{''.join(entries)}</Relationships>"
