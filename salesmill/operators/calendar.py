"""Date spines for reports that must include days with no activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, explode, sequence, unix_date


def calendar_days(df: DataFrame, date_column: str, output_column: str) -> DataFrame:
    """Return one row per day from a column's earliest to its latest date, or no rows if it has no dates."""
    epoch_day = unix_date(date_column)
    date_range = df.agg(sequence(F.min(epoch_day), F.max(epoch_day)).alias("days"))
    return date_range.select(explode("days").alias("day")).select(
        date_from_unix_date("day").alias(output_column)
    )
