"""Pre-load validation for all destinations. Invalid rows are quarantined with a rejection reason."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from salesmill.operators.validation import (
    violates_any_rule,
    conform_to_spec,
    flag_duplicate_keys,
    get_rejected_rows,
)
from salesmill.parallel import run_concurrently
from salesmill.schemas import TableSpec
from salesmill.scratch import ScratchTable, checkpoint
from salesmill.sinks.store import Store
from salesmill.sources.workbooks import unreadable_files

logger = logging.getLogger(__name__)

UNREADABLE_WORKBOOKS = "workbooks"

_REJECTED = "is_rejected"


def validate_and_quarantine(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    quarantine: Store,
    unique_keys: bool = False,
) -> dict[str, DataFrame]:
    """Quarantine rows that fail validation and return the valid rows, conformed to each table's spec.

    With ``unique_keys``, all otherwise valid rows that share a key are also rejected.
    """

    def flag_and_materialize(name: str) -> ScratchTable:
        df, spec = tables[name], specs[name]
        if unique_keys and spec.key:
            df = flag_duplicate_keys(checkpoint(df), spec)
        return ScratchTable(
            df.withColumn(_REJECTED, violates_any_rule(df, spec)), split_by=_REJECTED
        )

    flagged = run_concurrently(quarantine.spark, tables, flag_and_materialize)
    rejected = {
        name: get_rejected_rows(table.part(True).drop(_REJECTED), specs[name])
        for name, table in flagged.items()
    }
    quarantine.update(replace=rejected)
    return {
        name: conform_to_spec(table.part(False), specs[name])
        for name, table in flagged.items()
    }


def report_unreadable_workbooks(files: DataFrame, quarantine: Store) -> None:
    """Record workbooks with an ``error`` in the quarantine store and log a warning if there are any."""
    if count := quarantine.save(UNREADABLE_WORKBOOKS, unreadable_files(files)).count():
        logger.warning(
            "%d unreadable workbooks are listed in %s",
            count,
            quarantine.folder / UNREADABLE_WORKBOOKS,
        )
