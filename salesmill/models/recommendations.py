"""Next-purchase product recommendations for each customer.

Products are related if several customers bought both. A product's score for a customer is its overall
popularity plus its strongest relation to any product they own. The result is the exact top N by that
score, computed without cross joining customers and products or enumerating every product pair of a
shared guest account.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    xxhash64,
)

from salesmill.models.orders import CUT_OFF
from salesmill.operators.itemsets import frequent_itemsets
from salesmill.operators.joins import lookup_join, union_all, drop_null_keys
from salesmill.operators.ordering import top_per_group, with_row_index
from salesmill.sales import dated_lines
from salesmill.schemas import ROW_INDEX
from salesmill.scratch import ScratchTable, checkpoint
from salesmill.session import setting
from salesmill.sources.tables import read_sources

NUM_OFFERS = 10

# A co-purchase by a single customer is not enough to relate two products.
MIN_JOINT_BUYERS = 2
# Smoothing term added to each product's total support, so a few chance co-purchases don't create a strong relation.
RELATION_PRIOR = 5.0

# A customer's candidates are spread over one salt bucket per this many products owned.
PURCHASES_PER_SALT_BUCKET = 1_000
# Each purchase fans out into dozens of pairs and candidates after the shuffle, so keep task inputs small.
TASK_INPUT_SIZE = "4m"

_PURCHASE_KEY = ["customer_id", "product_id"]
_OFFER_KEY = ["customer_id", "offer_id"]


def select_top_offers(
    history: DataFrame, popularity: DataFrame, relations: DataFrame, num_offers: int
) -> DataFrame:
    """Return each customer's highest-scoring unpurchased products, ranked from 1 in ``place``.

    ``history`` holds the distinct purchases, with the customer's product count in ``owned``.
    ``popularity`` holds the baseline ``score`` of each ``offer_id`` and its 0-based ``rank`` by that score.
    ``relations`` holds the higher ``score`` that an ``offer_id`` gets for owners of a ``product_id``.
    """
    score_order = [desc("score"), "offer_id"]
    purchased = history.select(*_PURCHASE_KEY).toDF(*_OFFER_KEY)

    ranked = drop_null_keys(relations, ["product_id", "offer_id"]).withColumn(
        "place",
        row_number().over(Window.partitionBy("product_id").orderBy(*score_order)),
    )
    within_rank_limit = col("place") <= col("owned") + num_offers

    # A shortlist of 2 * num_offers is enough unless the customer already owns more than half of it.
    shortlists = ranked.filter(col("place") <= 2 * num_offers)
    shortlists_to_check = lookup_join(
        history.filter(col("owned") > num_offers), shortlists, "product_id", "inner"
    )
    owned_counts = (
        shortlists_to_check.join(purchased, _OFFER_KEY, "left_semi")
        .groupBy(*_PURCHASE_KEY, "owned")
        .count()
    )
    exhausted = owned_counts.filter(col("count") > num_offers)
    fallback = exhausted.join(
        ranked.filter(col("place") > 2 * num_offers), "product_id"
    ).filter(within_rank_limit)

    candidates = [
        lookup_join(history, shortlists, "product_id", "inner").filter(
            within_rank_limit
        ),
        fallback.groupBy(*_OFFER_KEY, "owned").agg(F.max("score").alias("score")),
        _popular_candidates(history, popularity, num_offers),
        history.withColumnRenamed("product_id", "offer_id").withColumn(
            "bought", lit(True)
        ),
    ]
    salted_key = ["customer_id", "lane"]
    unpurchased = (
        union_all(candidates)
        .withColumn(
            "lane",
            pmod(xxhash64("offer_id"), ceil(col("owned") / PURCHASES_PER_SALT_BUCKET)),
        )
        .repartition(*salted_key)
        .groupBy(*salted_key, "offer_id")
        .agg(F.max("score").alias("score"), F.max("bought").alias("bought"))
        .filter(isnull("bought"))
    )
    top_offers = top_per_group(
        top_per_group(unpurchased, salted_key, score_order, num_offers),
        ["customer_id"],
        score_order,
        num_offers,
    )
    return top_offers.select(
        "customer_id", "place", col("offer_id").alias("product_id")
    )


def relation_strengths(purchases: DataFrame) -> DataFrame:
    """Compute each ``offer_id``'s smoothed share of the exact co-purchase counts of each ``product_id``.

    A product has at most one relation per other product. Relations are shuffled once and stay
    partitioned by product for ranking.
    """
    pairs = frequent_itemsets(
        purchases.select(*_PURCHASE_KEY).toDF("basket", "item"),
        MIN_JOINT_BUYERS,
        max_size=2,
    )
    first = col("items")[0]
    second = col("items")[1]
    both_directions = stack(lit(2), first, second, second, first).alias(
        "product_id", "offer_id"
    )
    smoothed_total = (
        F.sum("support").over(Window.partitionBy("product_id")) + RELATION_PRIOR
    )
    co_purchases = pairs.select(both_directions, "support").withColumn(
        "total", smoothed_total
    )
    return co_purchases.withColumn("strength", col("support") / col("total"))


def recommend(lines: DataFrame, num_offers: int = NUM_OFFERS) -> DataFrame:
    """Recommend to each customer the top products in the dated sales lines that they have not bought."""
    purchases = checkpoint(lines.select(*_PURCHASE_KEY).dropna().distinct())
    with setting(
        lines.sparkSession,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        TASK_INPUT_SIZE,
    ):
        products = with_row_index(
            purchases.groupBy("product_id").agg(count("*").alias("buyers")),
            ["product_id"],
        )
        max_buyers, purchase_count = (
            value or 1
            for value in products.agg(F.max("buyers"), F.sum("buyers")).first()
        )
        # Encode each product as an integer that sorts like its id, with its buyer count in the low bits to save a join.
        base = 1 << max_buyers.bit_length()
        codes = products.select(
            "product_id",
            (col(ROW_INDEX) * base + col("buyers")).alias("code"),
            "buyers",
        )
        popularity_score = col("offer_id") % base / purchase_count

        encoded = (
            lookup_join(purchases, codes, "product_id", "inner")
            .select("customer_id", "code")
            .toDF(*_PURCHASE_KEY)
        )
        owned_counts = purchases.groupBy("customer_id").agg(count("*").alias("owned"))
        history = checkpoint(lookup_join(encoded, owned_counts, "customer_id"))
        popularity = _popularity_ranks(codes).withColumn("score", popularity_score)
        score = (popularity_score + col("strength")).alias("score")
        relations = relation_strengths(history).select("product_id", "offer_id", score)
        top_offers = select_top_offers(
            history, popularity, relations, num_offers
        ).withColumnRenamed("product_id", "code")
        return ScratchTable(
            lookup_join(top_offers, codes, "code").select(
                "customer_id", "place", "product_id"
            )
        ).rows


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Recommend ten products per customer, based on purchases before the cut-off date."""
    return recommend(
        dated_lines(read_sources(spark, data_dir)).filter(
            col("purchase_date") < cut_off
        )
    )


def _popularity_ranks(codes: DataFrame) -> DataFrame:
    """Rank products by descending buyer count."""
    buyer_counts = codes.select(
        (-col("buyers")).alias("negated_buyers"), col("code").alias("offer_id")
    )
    return with_row_index(buyer_counts).select("offer_id", col(ROW_INDEX).alias("rank"))


def _popular_candidates(
    history: DataFrame, popularity: DataFrame, num_offers: int
) -> DataFrame:
    """Generate candidates guaranteed to include each customer's most popular unpurchased products.

    These all lie within ``num_offers`` ranks of the top, or of a product that the customer owns.
    """
    start_ranks = history.groupBy("customer_id", "owned").agg(lit(-1).alias("rank"))
    owned_ranks = lookup_join(history, popularity, {"product_id": "offer_id"}).filter(
        col("rank") < col("owned") + num_offers
    )
    next_ranks = explode(sequence(col("rank") + 1, col("rank") + num_offers)).alias(
        "rank"
    )
    return lookup_join(
        union_all([start_ranks, owned_ranks]).select(
            "customer_id", "owned", next_ranks
        ),
        popularity,
        "rank",
        "inner",
    )
