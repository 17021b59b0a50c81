"""DuckDB reference queries for validating job output on a second engine.

Each ``.sql`` file is stored next to its job and reads the tables of a data folder as views. It may use
the shared CTEs in ``sales.sql`` and the three parser macros below.
"""

from __future__ import annotations

import re
from importlib import resources

_PARSER_MACROS = {
    "money": r"CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') "
    "THEN TRY_CAST(trim(@) AS DECIMAL(10, 2)) END",
    "whole_number": "CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(@) AS INTEGER) END",
    "valid_time": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') "
    "AND @ NOT LIKE '0000%' THEN TRY_CAST(@ AS TIMESTAMP) END",
}


def load_sql(name: str) -> str:
    """Load a query by name, such as ``reports/sales_cube``, and expand it into a self-contained statement."""
    return expand_query(_read(name))


def expand_query(query: str) -> str:
    """Prepend the shared CTEs to a query and expand the parser macros."""
    statement = f"WITH\n{_read('sales')}SELECT * FROM (\n{query})"
    macro_pattern = rf"\b({'|'.join(_PARSER_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern,
        lambda match: f"({_PARSER_MACROS[match[1]].replace('@', match[2])})",
        statement,
    )


def _read(name: str) -> str:
    return (
        resources.files("salesmill").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
