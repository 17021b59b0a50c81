"""Exact Jaccard similarity self-join of documents over their word shingles.

Matching pairs are found by T-occurrence search in bounded-size inverted indexes. No step introduces
false negatives:

1. Prefilter documents that have too many corpus-unique shingles to reach the threshold. Counting these
   over a fixed hash range is enough to prune most of a corpus.
2. Deduplicate identical shingle sets, and merge identical posting lists into one weighted list.
3. Group sets into families by pivot (the lowest-id set they overlap most) and index each family in
   blocks. A set queries its own family and every larger one that shares one of its rarest posting lists.
4. Each task runs DivideSkip on one block for a bounded batch of queries (a lane). It emits only per-set
   match counts and a spanning forest of the matches; connected components merges the forests.

A large cluster of near-duplicates would make the search quadratic. Its members share enough of a common
core that every pair is guaranteed to match, so they are counted as a clique and queried only by sets
outside it.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from salesmill.llm import arrays
from salesmill.llm.divide_skip import divide_skip
from salesmill.operators.components import connected_components
from salesmill.operators.joins import lookup_join, union_with_label
from salesmill.scratch import ScratchTable, checkpoint


@dataclass(frozen=True)
class JoinSettings:
    """Documents match at a Jaccard similarity of at least ``percent``. Block and clique sizes only affect performance."""

    percent: int = 75
    shingle_words: int = 5
    block_sets: int = 256
    block_postings: int = 200_000
    min_clique: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the percentage must lie in (0, 100], and a shingle needs a word"
            )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` (its component's minimum id).

    Full texts are compared, with A-Z lowercased. A text shorter than the shingle width yields one
    shingle; a null or blank text has no shingles and no matches. Duplicate rows count as separate
    documents and match each other. A row with a null id can match, but never supplies the component id.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _compute_similarity_classes(docs, settings).select(
        "row.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the lowest-id row of each connected component, with all its columns. Duplicate rows collapse to one."""
    representatives = (
        _compute_similarity_classes(docs, settings).filter("row = leader").select("row")
    )
    row_num = row_number().over(
        Window.partitionBy("row").orderBy(xxhash64(col("document").cast("string")))
    )
    deduplicated = (
        docs.select(_row_key(), struct("*").alias("document"))
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduplicated.join(representatives.distinct(), "row").select("document.*")


def _row_key() -> Column:
    """Build a key that distinguishes rows even when ids are null or duplicated. Null ids sort last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("row")


def _compute_similarity_classes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = docs.select(_row_key(), "text")
    rows = _prefilter_texts(texts, settings)
    sets = checkpoint(
        rows.filter("may_link")
        .groupBy("digest", "size")
        .agg(
            F.min("number").alias("set"),
            F.min("row").alias("row"),
            count("*").alias("copies"),
        )
    )
    members = _assign_families(
        _build_set_records(_build_postings(texts, sets, settings), settings), settings
    )
    clique_edges = members.filter("clique").select(
        "set", "family", col("family_copies") - col("copies")
    )
    edges = checkpoint(_find_similar_sets(members, settings).union(clique_edges))

    components = connected_components(edges.select("set", "root")).toDF(
        "set", "component"
    )
    match_counts = edges.groupBy("set").agg(F.sum("links").alias("links"))
    clustered_sets = (
        sets.join(components, "set", "left")
        .join(match_counts, "set", "left")
        .withColumn("component", coalesce("component", "set"))
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
    )
    representatives = clustered_sets.groupBy("component").agg(
        F.min("row").alias("leader")
    )
    set_results = lookup_join(clustered_sets, representatives, "component").select(
        "digest", "leader", "n_links"
    )
    return (
        lookup_join(rows, set_results, "digest")
        .withColumn("leader", coalesce("leader", "row"))
        .fillna({"n_links": 0})
    )


def _prefilter_texts(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's unique ``number``, shingle set ``size`` and ``digest``, and ``may_link`` candidate flag."""
    summary_schema = (
        "size long, digest struct<low: long, high: long>, sample array<long>"
    )
    summary = arrays.map_texts(
        partial(_summarize_shingles, settings), summary_schema, "text"
    ).alias("summary")
    numbered = texts.select("row", summary).select(
        "row", "summary.*", monotonically_increasing_id().alias("number")
    )
    summaries = ScratchTable(numbered)
    unique_shingle_counts = (
        summaries.rows.select("number", explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("number").alias("number"))
        .filter("holders = 1")
        .groupBy("number")
        .agg(count("*").alias("own"))
    )
    size = col("size")
    is_candidate = (size > 0) & (
        100 * (size - coalesce("own", lit(0))) >= settings.percent * size
    )
    rows = (
        summaries.rows.drop("sample")
        .join(unique_shingle_counts, "number", "left")
        .withColumn("may_link", is_candidate)
    )
    prefiltered = ScratchTable(rows)
    summaries.discard()
    return prefiltered.rows


def _build_postings(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per set and shared posting ``list``, with its length (``holders``) and minimum set id (``pivot``)."""
    shingles = arrays.map_texts(
        partial(_build_shingle_lists, settings), "array<long>", "text"
    ).alias("shingles")
    shingled = ScratchTable(
        lookup_join(texts, sets, "row", "inner")
        .select("set", "size", "copies", shingles)
        .dropDuplicates(["set"])
    )
    postings = shingled.rows.select(
        "set", "size", "copies", explode("shingles").alias("shingle")
    )
    posting_lists = ScratchTable(
        postings.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            bit_xor(xxhash64("set")).alias("list"),
            F.min("set").alias("pivot"),
        )
        .filter("holders > 1")
        .groupBy("holders", "list", "pivot")
        .agg(count("*").alias("weight"), F.min("shingle").alias("shingle"))
    ).rows
    return lookup_join(postings, posting_lists, "shingle", "inner")


def _build_set_records(postings: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return sets with enough ``shared`` shingles to match, with their ``lists`` (rarest first) and dominant ``pivot``."""
    records = (
        postings.repartition("set")
        .groupBy("set", "size", "copies", "pivot")
        .agg(
            collect_list(struct("holders", "list", "weight")).alias("lists"),
            F.sum("weight").alias("held"),
        )
        .groupBy("set", "size", "copies")
        .agg(
            sort_array(flatten(collect_list("lists"))).alias("lists"),
            F.sum("held").alias("shared"),
            max_by("pivot", struct("held", "pivot")).alias("pivot"),
        )
    )
    return ScratchTable(
        records.filter(100 * col("shared") >= settings.percent * col("size"))
    ).rows


def _assign_families(records: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add each record's ``family`` and family statistics. The clique in a pivot group forms a separate family.

    A pivot group's core is those of its posting lists that are longer than half the group size. The overlap
    of two sets is at least the sum of their core overlaps minus the core size; within the clique, this
    lower bound meets the similarity threshold.
    """
    large_groups = (
        records.groupBy("pivot")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") >= settings.min_clique)
    )
    with_group_size = lookup_join(records, large_groups, "pivot")
    core_lists = F.filter("lists", lambda entry: 2 * entry["holders"] > col("crowd"))
    core_sizes = (
        with_group_size.select("pivot", inline(core_lists))
        .distinct()
        .groupBy("pivot")
        .agg(F.sum("weight").alias("core"))
    )
    core_overlap = aggregate(
        core_lists, lit(0).cast("long"), lambda acc, entry: acc + entry["weight"]
    )
    in_clique = (100 + settings.percent) * (
        2 * core_overlap - col("core")
    ) >= 2 * settings.percent * col("size")
    flagged = checkpoint(
        lookup_join(with_group_size, core_sizes, "pivot").withColumn(
            "clique", in_clique.eqNullSafe(True)
        )
    )
    families = flagged.groupBy("pivot", "clique").agg(
        F.min("set").alias("family"),
        count("*").alias("family_sets"),
        F.sum("copies").alias("family_copies"),
        _required_block_count(F.size("lists"), settings).alias("blocks"),
    )
    return checkpoint(lookup_join(flagged, families, ["pivot", "clique"]))


def _build_query_routes(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find the ``host`` families each set must query by prefix filtering: matching sets have overlapping prefixes."""
    percent, size = settings.percent, col("size")

    def extend_prefix(acc: Column, entry: Column) -> Column:
        increment = (100 * acc["rest"] >= percent * size).cast("int")
        return struct(
            (acc["length"] + increment).alias("length"),
            (acc["rest"] - entry["weight"]).alias("rest"),
        )

    prefix = aggregate(
        "lists",
        struct(lit(0).alias("length"), col("shared").alias("rest")),
        extend_prefix,
    )
    members = members.withColumns(
        {"volume": F.size("lists"), "rank": struct("family_sets", "family")}
    )
    probes = members.select(
        "set",
        "size",
        "volume",
        "rank",
        explode(F.slice("lists.list", 1, prefix["length"])).alias("list"),
    )
    size_bounds = probes.groupBy("list", col("rank").alias("host_rank")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    size_filter = (100 * col("largest") >= percent * size) & (
        100 * size >= percent * col("smallest")
    )
    candidates = lookup_join(probes, size_bounds, "list", "inner").filter(
        size_filter & (col("rank") < col("host_rank"))
    )
    cross_family_routes = candidates.select(
        "set", "volume", col("host_rank.family").alias("host")
    ).distinct()
    return checkpoint(
        cross_family_routes.union(
            members.filter(~col("clique")).select("set", "volume", "family")
        )
    )


def _find_similar_sets(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return rows of ``set``, a ``root`` in its component and a match count (``links``). Each pair is counted once."""

    def explode_range(stop_col: str, start: Column = lit(0)) -> Column:
        return explode(sequence(start, col(stop_col) - 1))

    routes = _build_query_routes(members, settings)
    lane_counts = routes.groupBy("host").agg(
        _required_block_count(col("volume"), settings).alias("lanes")
    )
    grid_sizes = lane_counts.join(
        members.filter("set = family").select(col("family").alias("host"), "blocks"),
        "host",
    )
    records = members.select(
        "set", "size", "copies", "family", "lists.list", "lists.weight"
    )
    block_id = pmod(xxhash64("set"), col("blocks"))

    indexed = (
        lookup_join(records, grid_sizes, {"family": "host"}, "inner")
        .withColumn("block", block_id)
        .withColumn("lane", explode_range("lanes"))
    )
    queries = (
        lookup_join(
            lookup_join(routes, records, "set", "inner"), grid_sizes, "host", "inner"
        )
        .withColumn(
            "block",
            explode_range(
                "blocks", when(col("host") == col("family"), block_id).otherwise(0)
            ),
        )
        .withColumn("lane", pmod(F.hash("set"), col("lanes")))
    )
    cells = union_with_label({"indexed": indexed, "query": queries}, "role").drop(
        "family", "volume", "blocks", "lanes"
    )
    return cells.groupBy("host", "block", "lane").applyInArrow(
        lambda cell: _search_cell(cell, settings.percent),
        "set long, root long, links long",
    )


def _required_block_count(posting_count: Column, settings: JoinSettings) -> Column:
    return ceil(
        greatest(
            count("*") / settings.block_sets,
            F.sum(posting_count) / settings.block_postings,
        )
    )


def _search_cell(cell: pa.Table, percent: int) -> pa.Table:
    records = cell.sort_by("set").to_pylist()
    indexed, queries = (
        [record for record in records if record["role"] == role]
        for role in ("indexed", "query")
    )
    position_by_set = {
        record["set"]: position for position, record in enumerate(indexed)
    }
    index = defaultdict(list)
    for position, record in enumerate(indexed):
        for list_id in record["list"]:
            index[list_id].append(position)

    match_counts, parents = defaultdict(int), {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for query in queries:
        posting_lists = [
            (index[list_id], weight)
            for list_id, weight in zip(query["list"], query["weight"])
            if list_id in index
        ]
        min_overlap = -(-percent * query["size"] // 100)
        for position, overlap in divide_skip(
            posting_lists, min_overlap, first=position_by_set.get(query["set"], -1) + 1
        ):
            candidate = indexed[position]
            if 100 * overlap >= percent * (query["size"] + candidate["size"] - overlap):
                match_counts[query["set"]] += candidate["copies"]
                match_counts[candidate["set"]] += query["copies"]
                roots = find_root(query["set"]), find_root(candidate["set"])
                parents[max(roots)] = min(roots)
    columns = {
        "set": match_counts.keys(),
        "root": map(find_root, match_counts),
        "links": match_counts.values(),
    }
    return pa.table(
        {name: pa.array(list(values), pa.int64()) for name, values in columns.items()}
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's distinct shingles."""
    words = arrays.TokenizedBatch(texts)
    padded = np.append(words.padded(words.hashes(), width), np.zeros(width, np.uint64))
    window_hashes = arrays.hash_sequence(
        *(padded[shift : shift - width] for shift in range(width))
    )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_idx, shingle_idx = arrays.expand_group_indices(counts)
    hashes = window_hashes[words.offsets[text_idx] + width * text_idx + shingle_idx]
    offsets = arrays.counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_mask = arrays.run_start_mask(hashes) | (shingle_idx == 0)
    return arrays.counts_to_offsets(distinct_mask)[offsets], hashes[distinct_mask]


def _build_shingle_lists(settings: JoinSettings, texts: pa.Array) -> pa.Array:
    offsets, hashes = _build_shingle_sets(texts, settings.shingle_words)
    return arrays.list_array(offsets, hashes.view(np.int64))


def _summarize_shingles(settings: JoinSettings, texts: pa.Array) -> pa.Array:
    """Return the size, digest and hash sample of each text's shingle set.

    The sampling rate is 1.5 times the maximum fraction of corpus-unique shingles a matching set can have.
    """
    offsets, hashes = _build_shingle_sets(texts, settings.shingle_words)
    sample_mask = hashes >> 32 < 1.5 * (100 - settings.percent) / 100 * 2**32
    low, high = (
        arrays.group_sums(values, offsets).view(np.int64)
        for values in (hashes, arrays.splitmix64_mix(hashes))
    )
    return arrays.struct_array(
        size=np.diff(offsets),
        digest=arrays.struct_array(low=low, high=high),
        sample=arrays.list_array(
            arrays.counts_to_offsets(sample_mask)[offsets],
            hashes[sample_mask].view(np.int64),
        ),
    )
