"""Exact frequent itemsets of bounded size, for baskets of any size.

Itemsets grow one item at a time, as in Apriori (Agrawal and Srikant, 1994). An *occurrence* records
that a ``basket`` contains a frequent itemset, stored as its ``prefix`` and its largest ``item``. Two
occurrences with the same basket and prefix combine into an occurrence of the next larger itemset.

Pair generation is cheap in a basket of bounded size. A large basket is never collected, and is first
pruned by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): an itemset needs ``min_support``
baskets, so it is still found if each item is pruned from its ``min_support - 1`` largest ones. Each
pair keeps the ids of its items' pruned baskets, which resolves most of those baskets without a join.
The rest are probed for the itemsets found in other baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from salesmill.operators.joins import lookup_join, union_all
from salesmill.operators.ordering import top_per_group
from salesmill.scratch import checkpoint

LARGE_BASKET_THRESHOLD = 64

_GROUP_KEY = ["basket", "prefix"]
_ITEMSET_KEY = ["prefix", "item"]
_PAIR_KEY = ["basket", "prefix", "item", "partner"]


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    crowded_above: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` sorted ``items`` whose ``support`` is at least ``min_support`` baskets.

    ``basket_items`` must hold distinct, non-null ``basket`` and ``item`` pairs and is read several times.
    ``crowded_above`` is the size above which a basket counts as large. It only selects the pairing
    strategy and never changes the result.
    """
    levels = union_all(_mine_levels(basket_items, min_support, max_size, crowded_above))
    return levels.select(array_append("prefix", col("item")).alias("items"), "support")


def _mine_levels(
    basket_items: DataFrame, min_support: int, max_size: int, large_threshold: int
) -> Iterator[DataFrame]:
    occurrences = basket_items.select(
        "basket", F.slice(array("item"), 1, 0).alias("prefix"), "item"
    )
    frequent = _count_support(occurrences).filter(col("support") >= min_support)
    has_large_groups = True
    for size in range(2, max_size + 1):
        occurrences = lookup_join(occurrences, frequent, _ITEMSET_KEY, "left_semi")
        # Groups only shrink as itemsets grow, so once no large group remains, later levels can skip this check.
        if has_large_groups:
            occurrences = checkpoint(occurrences)
            group_sizes = occurrences.groupBy(*_GROUP_KEY).agg(
                count("*").alias("group_size")
            )
            large_groups = group_sizes.filter(col("group_size") > large_threshold)
            has_large_groups = not large_groups.isEmpty()
        if has_large_groups:
            occurrences, support_counts = _generate_next_level(
                occurrences, large_groups, min_support
            )
        else:
            occurrences = _extend_itemsets(_pair_small_groups(occurrences))
            if size < max_size:
                occurrences = checkpoint(occurrences)
            support_counts = _count_support(occurrences)
        frequent = support_counts.filter(col("support") >= min_support)
        yield frequent


def _count_support(occurrences: DataFrame, *extra_keys: str) -> DataFrame:
    return occurrences.groupBy(*_ITEMSET_KEY, *extra_keys).agg(
        count("*").alias("support")
    )


def _extend_itemsets(pairs: DataFrame) -> DataFrame:
    """Convert each pair into an occurrence of the next larger itemset."""
    extended_columns = {
        "prefix": array_append("prefix", col("item")),
        "item": col("partner"),
    }
    return pairs.withColumns(extended_columns).drop("partner")


def _pair_small_groups(occurrences: DataFrame) -> DataFrame:
    """Generate the item pairs within groups that are known to be small."""
    groups = occurrences.groupBy(*_GROUP_KEY).agg(
        sort_array(collect_list("item")).alias("members")
    )
    exploded = groups.select("*", posexplode("members").alias("index", "item"))
    later_members = F.slice("members", col("index") + 2, F.size("members"))
    return exploded.select(*_GROUP_KEY, "item", explode(later_members).alias("partner"))


def _generate_next_level(
    occurrences: DataFrame, large_groups: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences and support counts of the next level's candidate itemsets, for groups of any size."""
    members = checkpoint(lookup_join(occurrences, large_groups, _GROUP_KEY))
    large_members = members.filter(isnotnull("group_size"))
    pruned = top_per_group(
        large_members,
        _ITEMSET_KEY,
        [desc("group_size"), desc("basket")],
        min_support - 1,
    )
    sized_basket = struct("group_size", "basket")
    pruned_baskets = pruned.groupBy(*_ITEMSET_KEY).agg(
        sort_array(collect_list(sized_basket), asc=False).alias("sat_out")
    )
    is_pruned = array_contains("sat_out", sized_basket).eqNullSafe(True)
    retained = checkpoint(
        lookup_join(members, pruned_baskets, _ITEMSET_KEY).filter(~is_pruned)
    )

    annotated = retained.withColumn("item", struct("item", "sat_out"))
    small = annotated.filter(isnull("group_size"))
    large = annotated.filter(isnotnull("group_size"))
    pairs = union_all([_pair_small_groups(small), _pair_large_groups(large)]).select(
        "*",
        array_intersect("item.sat_out.basket", "partner.sat_out.basket").alias(
            "shared"
        ),
        concat(
            _build_probes("item", "partner", min_support),
            _build_probes("partner", "item", min_support),
        ).alias("probes"),
    )
    extended = _extend_itemsets(
        pairs.withColumns(
            {member: col(member)["item"] for member in ("item", "partner")}
        )
    )
    known_support = col("support") + coalesce(array_size("shared"), lit(0))
    candidates = checkpoint(
        _count_support(extended, "shared", "probes").withColumn(
            "support", known_support
        )
    )

    parent_prefix = F.slice("prefix", 1, F.size("prefix") - 1).alias("parent")
    probes = candidates.select(*_ITEMSET_KEY, parent_prefix, inline("probes"))
    probe_targets = large.select(*_GROUP_KEY, "item.item").toDF(
        "basket", "parent", "sought"
    )
    hits = lookup_join(
        probes, probe_targets, probe_targets.columns, "left_semi"
    ).select(*_GROUP_KEY, "item")
    both_pruned = candidates.select(*_ITEMSET_KEY, explode("shared").alias("basket"))

    has_probes = coalesce(array_size("probes"), lit(0)) > 0
    resolved, unresolved = (
        candidates.filter(condition).select(*_ITEMSET_KEY, "support")
        for condition in (~has_probes, has_probes)
    )
    recounted = (
        union_all([unresolved, _count_support(hits)])
        .groupBy(*_ITEMSET_KEY)
        .agg(F.sum("support").alias("support"))
    )
    return union_all(
        [extended.select(*_GROUP_KEY, "item"), both_pruned, hits]
    ), union_all([resolved, recounted])


def _build_probes(pruned_column: str, other_column: str, min_support: int) -> Column:
    """List each ``basket`` where one item of a pair was pruned and the other, ``sought``, may have been retained.

    An item is retained only in baskets that sort, by size and then id, below its ``min_support - 1`` pruned ones.
    """
    last_pruned = get(f"{other_column}.sat_out", min_support - 2)
    baskets_to_probe = F.filter(
        f"{pruned_column}.sat_out", lambda sized_basket: sized_basket < last_pruned
    )
    target_item = col(f"{other_column}.item").alias("sought")
    return transform(
        baskets_to_probe,
        lambda sized_basket: struct(
            sized_basket["basket"].alias("basket"), target_item
        ),
    )


def _pair_large_groups(members: DataFrame) -> DataFrame:
    """Generate the item pairs within large groups, splitting each group into blocks to spread it across tasks."""
    num_blocks = ceil(sqrt("group_size"))
    replicated = members.select(
        *_GROUP_KEY, "item", explode(sequence(lit(0), num_blocks - 1)).alias("block")
    )
    partners = members.select(
        *_GROUP_KEY,
        col("item").alias("partner"),
        pmod(F.hash("item"), num_blocks).alias("block"),
    )
    return (
        lookup_join(replicated, partners, [*_GROUP_KEY, "block"], "inner")
        .filter("item < partner")
        .select(*_PAIR_KEY)
    )
