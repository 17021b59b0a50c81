"""Parse the first sheet of an XLSX file on an executor, since Spark has no built-in reader for the format."""

from __future__ import annotations

import functools
import io
import math
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

from salesmill.parallel import register_module_by_value

register_module_by_value(__name__)

# Row number, cell values as strings, and cell types (text, number, date, boolean or error).
SheetRow = tuple[int, list[str | None], list[str | None]]

# The built-in number formats that show a date, and those that show a time of day (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 18), *range(27, 32), *range(34, 37), *range(50, 59)}
_TIME_FORMAT_IDS = {*range(18, 23), 32, 33, *range(45, 48)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    ValueError,
    OSError,
    RuntimeError,
)


class UnreadableWorkbookError(Exception):
    """Raised when a file is corrupt or is not a valid XLSX workbook."""


def iter_sheet_rows(content: bytes, untitled: bool = False) -> Iterator[SheetRow]:
    """Yield the header, then each data row with a value in a named column, padded to the header's width.

    Empty cells and cells in unnamed columns are None. With ``untitled`` the latter are kept, even if
    that makes a row wider than the header. Corruption may be detected only after some rows are yielded.
    """
    try:
        header: list[str | None] | None = None
        for row_number, cells in _Workbook(content).rows():
            if header is None:
                column_names = (
                    {column: value for column, value, _ in cells}
                    if row_number == 1
                    else {}
                )
                header = [
                    column_names.get(column)
                    for column in range(max(column_names, default=-1) + 1)
                ]
                yield 1, header, [name and "text" for name in header]
            values, cell_types = [None] * len(header), [None] * len(header)
            for column, value, cell_type in cells:
                if column < len(header) and header[column]:
                    values[column], cell_types[column] = value, cell_type
            if row_number > 1 and any(values):
                for column, value, cell_type in cells if untitled else ():
                    padding = [None] * (column + 1 - len(values))
                    values += padding
                    cell_types += padding
                    values[column], cell_types[column] = value, cell_type
                yield row_number, values, cell_types
        if header is None:
            yield 1, [], []
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


class _Workbook:
    """Parser for a workbook's first sheet that resolves shared strings and date styles."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._links("")["officeDocument"]
        root = fromstring(self.archive.read(workbook_path))
        relationships = self._links(workbook_path)
        self.tags = {
            name: root.tag.removesuffix("workbook") + name
            for name in ("row", "c", "v", "is", "si", "r", "t")
        }
        first_sheet = {
            name.rpartition("}")[2]: value
            for name, value in root.findall("{*}sheets/*")[0].items()
        }
        self.sheet_path = relationships[first_sheet["id"]]
        uses_1904_epoch = any(
            option.get("date1904") in ("1", "true")
            for option in root.findall("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        self.strings = [
            self._text(item)
            for item in self._elements(relationships.get("sharedStrings"), "si")
        ]
        self.shows_time = (
            _parse_date_styles(fromstring(self.archive.read(relationships["styles"])))
            if "styles" in relationships
            else {}
        )

    def rows(self) -> Iterator[tuple[int, list[tuple[int, str, str]]]]:
        """Yield each row's number and its non-empty cells as (column index, value, type) tuples."""
        row_number = 0
        column_index = functools.cache(_column_index)
        for row in self._elements(self.sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            column = -1
            cells = []
            for cell in row.findall(self.tags["c"]):
                address = cell.get("r")
                column = (
                    column_index(address.rstrip(string.digits))
                    if address
                    else column + 1
                )
                value, cell_type = self._cell(cell)
                if value:
                    cells.append((column, value, cell_type))
            yield row_number, cells

    def _cell(self, cell: Element) -> tuple[str, str]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self.tags["is"]))), "text"
        raw_value = cell.findtext(self.tags["v"], "")
        if not raw_value or cell_type == "str":
            return _unescape(raw_value), "text"
        if cell_type == "s":
            return self.strings[int(raw_value)], "text"
        if cell_type == "b":
            return ("TRUE" if raw_value in ("1", "true") else "FALSE"), "boolean"
        if cell_type == "e":
            return raw_value, "error"
        shows_time = self.shows_time.get(int(cell.get("s", 0)))
        if cell_type == "d":
            days = (
                datetime.fromisoformat(raw_value).replace(tzinfo=None) - self.epoch
            ) / timedelta(days=1)
            return self._date(days, shows_time is not False), "date"
        date = None if shows_time is None else self._date(float(raw_value), shows_time)
        return (date, "date") if date else (raw_value, "number")

    def _date(self, days: float, shows_time: bool) -> str | None:
        try:
            timestamp = self.epoch + timedelta(seconds=math.floor(days * 86400 + 0.5))
        except (OverflowError, ValueError):
            return None
        return timestamp.isoformat(" ") if shows_time else timestamp.date().isoformat()

    def _text(self, item: Element) -> str:
        """Return a string item's text, concatenating rich text runs and omitting phonetic hints."""
        text = item.findtext(self.tags["t"], "")
        for run in item.findall(self.tags["r"]):
            text += run.findtext(self.tags["t"], "")
        return _unescape(text)

    def _elements(self, part: str | None, name: str) -> Iterator[Element]:
        """Stream elements with the given tag name from an XML part, clearing each after use to free memory."""
        if part is None:
            return
        tag = self.tags[name]
        for _, element in iterparse(self.archive.open(part)):
            if element.tag == tag:
                yield element
                element.clear()

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and relationship type."""
        folder, name = posixpath.split(part)
        relationships = {}
        for rel in fromstring(
            self.archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/")
            relationships[rel.attrib["Id"]] = relationships[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return relationships


def _parse_date_styles(styles: Element) -> dict[int, bool]:
    """Map the index of each date-formatted cell style to whether it includes a time component."""
    codes = {
        int(entry.attrib["numFmtId"]): entry.attrib["formatCode"]
        for entry in styles.findall("{*}numFmts/*")
    }
    shows_time = {}
    for style_index, style in enumerate(styles.findall("{*}cellXfs/*")):
        format_id = int(style.get("numFmtId", 0))
        if format_id in codes:
            symbols = set(_FORMAT_LITERALS.sub("", codes[format_id].lower()))
            if symbols & set("ymdhs"):
                shows_time[style_index] = bool(symbols & set("hs"))
        elif format_id in _DATE_FORMAT_IDS | _TIME_FORMAT_IDS:
            shows_time[style_index] = format_id in _TIME_FORMAT_IDS
    return shows_time


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"no column is called {letters!r}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
