"""Star schema in which each order line references exactly one customer, product and day.

Surrogate keys start at 1, with 0 reserved for the unknown member (a null id). Customers and products
that appear only in order lines get placeholder members, so joins in BI tools never drop fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from salesmill.functions.measures import sum_counts, sum_amounts
from salesmill.operators.calendar import calendar_days
from salesmill.operators.joins import lookup_join, union_with_label, union_all
from salesmill.operators.ordering import with_row_index
from salesmill.parallel import run_concurrently
from salesmill.sales import (
    get_customer_regions,
    get_product_catalogue,
    get_lines_with_milestones,
)
from salesmill.schemas import ROW_INDEX
from salesmill.scratch import ScratchTable
from salesmill.sources.tables import Sources, read_sources
from salesmill.workspace import Workspace

DIMENSIONS = ("customer", "product", "day")
FACT_TABLE = "sales"


def build_dimensional_model(sources: Sources) -> dict[str, DataFrame]:
    """Build the three dimensions and a fact table with each line's order id, price and surrogate keys."""
    purchase_date = col("purchase_date")
    columns = [
        "order_id",
        "usd_price",
        "customer_id",
        "product_id",
        purchase_date,
        purchase_date.cast("string").alias("day_id"),
    ]
    lines = ScratchTable(get_lines_with_milestones(sources).select(*columns)).rows
    days = calendar_days(lines, "purchase_date", "day")
    known_members = {
        "customer": get_customer_regions(sources),
        "product": get_product_catalogue(sources).select("product_id", "category"),
        "day": days.selectExpr("string(day)", "left(string(day), 7)"),
    }
    dimensions = run_concurrently(
        lines.sparkSession,
        known_members,
        lambda name: _build_dimension(known_members[name], lines.select(f"{name}_id")),
    )

    facts = lines
    for name, members in dimensions.items():
        key_lookup = members.select("member_id", "member_key").toDF(
            f"{name}_id", f"{name}_key"
        )
        facts = lookup_join(facts, key_lookup, f"{name}_id", match_nulls=True)
    return dimensions | {
        FACT_TABLE: facts.select(
            "order_id", "usd_price", *[f"{name}_key" for name in DIMENSIONS]
        )
    }


def dimensional_model_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact and dimension tables together and return each member's line count and revenue."""
    model = Workspace(spark, output_dir).model
    model.publish(build_dimensional_model(read_sources(spark, data_dir)))

    def with_sales_totals(name: str) -> DataFrame:
        members = model.read(name)
        lines = model.read(FACT_TABLE).select(
            col(f"{name}_key").alias("member_key"), lit(1).alias("line"), "usd_price"
        )
        sales_by_member = union_all([lines, members.select("member_key")]).groupBy(
            "member_key"
        )
        totals = sales_by_member.agg(
            sum_counts("line").alias("line_count"),
            sum_amounts("usd_price").alias("revenue"),
        )
        return members.join(totals, "member_key")

    return union_with_label(
        {name: with_sales_totals(name) for name in DIMENSIONS}, "dimension"
    )


def _build_dimension(known_members: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Assign surrogate keys to known (id, parent) members and referenced ids. The null id sorts first."""
    unknown_member = known_members.sparkSession.range(1).select(
        lit(None).cast("string")
    )
    flagged = known_members.toDF("member_id", "parent_label").withColumn(
        "described", lit(True)
    )
    grouped = union_all(
        [flagged, referenced_ids.union(unknown_member).toDF("member_id")]
    ).groupBy("member_id")
    is_placeholder = count("described") == 0
    members = grouped.agg(
        is_placeholder.alias("placeholder"), F.min("parent_label").alias("parent_label")
    )
    return with_row_index(members, ["member_id"]).withColumnRenamed(
        ROW_INDEX, "member_key"
    )
