"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in seeded order, once per allowed epoch, and the resulting stream
is split into equal blocks. A source entitled to ``v`` blocks has quotients ``v/1, v/3, v/5, ...``, and the
highest quotients are allocated the seats (output slots). Every prefix of the seats is itself a fair
apportionment, so splitting them into shards gives each shard integer quotas close to the weights. Each
seat's block is then chosen using a seeded offset.

Streams and quotients use distributed sorts, so no source has to fit in one task and the list of sources
need not fit in driver memory. No text is shuffled until the mix is applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from salesmill.llm.corpus import (
    WORD_PATTERN,
    let,
    split_words,
    temp_column_name,
    replace_text,
)
from salesmill.operators.joins import lookup_join
from salesmill.operators.ordering import with_row_index, with_running_total
from salesmill.schemas import ROW_INDEX
from salesmill.scratch import checkpoint

_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixSettings:
    """Mixing parameters. ``budget_share`` is the output size as a fraction of the total word count.

    The block size is reduced if a non-exhausted source would otherwise get fewer than ``min_blocks``
    blocks, which bounds the error from rounding to whole blocks.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    max_block_words: int = 2_048
    min_blocks: int = 200
    blocks_per_shard: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Documents are keyed by ``doc_id``, ``source`` and ``text_hash``.

    * ``documents``: each document's ``size`` in words and number of ``copies``.
    * ``targets``: each ``source`` with its ``source_size`` and ``target`` in words.
    * ``seats``: each ``seat`` with its ``shard`` and assigned ``source`` and ``block``.
    * ``pieces``: the document spans (``first_word``, ``n_words``) assigned to each seat, by ``epoch``.
    """

    block_words: int
    documents: DataFrame
    targets: DataFrame
    seats: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per shard and source."""
        return self.seats.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and words sampled across all epochs (``taken``)."""
        sampled_counts = self.pieces.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        documents = lookup_join(
            self.documents, sampled_counts, _DOCUMENT_KEY, match_nulls=True
        ).fillna({"taken": 0})
        rows = documents.withColumn("copy", explode(sequence(lit(1), "copies")))
        report = lookup_join(rows, self.targets, "source", match_nulls=True)
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a document mix from the ``weight`` of each ``source``. The plan is deterministic for a given seed.

    No source is read more than ``max_epochs`` times; any shortfall is redistributed to the others by
    weight. Null is treated as a regular source, and sources without a positive weight are excluded. Null
    or blank texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows all
    count and are sampled identically. Tied quotients are broken by source sort order. Other columns are
    ignored, and empty input produces an empty mix.
    """
    sizes = docs.select(
        *_document_key_columns(), size(split_words("text")).cast("long").alias("size")
    )
    documents = checkpoint(
        sizes.groupBy(*_DOCUMENT_KEY, "size").agg(count("*").alias("copies"))
    )
    doc_lengths = documents.withColumn("length", col("size") * col("copies"))
    targets = _compute_source_targets(doc_lengths, weights, settings)

    is_exhausted = col("target") >= settings.max_epochs * col("source_size")
    min_target = targets.filter(~is_exhausted & (col("target") > 0)).agg(
        F.min("target")
    ).first()[0] or float("inf")
    block_words = max(
        int(min(min_target / settings.min_blocks, settings.max_block_words)), 1
    )
    target_blocks = col("target") / block_words
    source_quotas = targets.withColumn(
        "claim", when(is_exhausted, ceil(target_blocks)).otherwise(target_blocks)
    )
    seat_count = round(source_quotas.agg(F.sum("claim")).first()[0] or 0)

    seeded_order = [xxhash64(lit(settings.seed), *_DOCUMENT_KEY), "doc_id", "text_hash"]
    doc_offsets = with_running_total(
        doc_lengths.filter("size > 0"), ["source"], seeded_order, "length"
    )
    streams = checkpoint(
        lookup_join(
            doc_offsets,
            source_quotas.filter("claim > 0"),
            "source",
            "inner",
            match_nulls=True,
        )
    )
    segments = _split_into_blocks(streams, block_words, settings.max_epochs)

    candidates = segments.filter("opens_block").select(
        "source", "source_size", "claim", "epoch", col("block").alias("turn")
    )
    allocated = apportion(candidates, seat_count).withColumn(
        "shard", _div(col("seat"), settings.blocks_per_shard)
    )
    seats = allocated.select(
        "seat",
        "shard",
        "source",
        _select_block(block_words, settings.seed).alias("block"),
    )
    sampled_segments = lookup_join(
        segments.filter("n_words > 0"),
        seats,
        ["source", "block"],
        "inner",
        match_nulls=True,
    )
    columns = [
        *_DOCUMENT_KEY,
        "size",
        "epoch",
        "first_word",
        "n_words",
        "seat",
        "shard",
    ]
    return MixPlan(
        block_words, documents, targets, seats, sampled_segments.select(*columns)
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mixed corpus with the columns of ``docs``, one row per sampled document and epoch.

    Fully sampled texts are unchanged; partially sampled texts keep only the selected words.
    """
    selections = plan.pieces.groupBy(*_DOCUMENT_KEY, "size", "epoch").agg(
        sort_array(collect_list(struct("first_word", "n_words"))).alias("spans"),
        F.sum("n_words").alias("taken"),
    )
    selections = selections.select(
        *_DOCUMENT_KEY, when(col("taken") < col("size"), col("spans")).alias("spans")
    )
    sampled_docs = lookup_join(
        docs.select(*_document_key_columns(), struct("*").alias("row")),
        selections,
        _DOCUMENT_KEY,
        "inner",
        match_nulls=True,
    )
    spans_col = temp_column_name()

    def concat_spans(words: Column) -> Column:
        slices = transform(
            spans_col,
            lambda span: F.slice(words, span["first_word"] + 1, span["n_words"]),
        )
        return array_join(flatten(slices), "")

    partial_text = let(
        split_words("text", rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), concat_spans
    )
    text = when(isnull(spans_col), col("text")).otherwise(partial_text)
    return replace_text(
        sampled_docs.select("row.*", col("spans").alias(spans_col)), text
    ).drop(spans_col)


def apportion(candidates: DataFrame, seat_count: int) -> DataFrame:
    """Assign a ``seat`` to the rows with the highest quotients ``claim / (2 * turn + 1)``.

    ``turn`` is a zero-based index within each ``source``.
    """
    quotient = col("claim") / (2 * col("turn") + 1)
    ranked = with_row_index(candidates, [quotient.desc(), "source"]).withColumnRenamed(
        ROW_INDEX, "seat"
    )
    return ranked.filter(col("seat") < seat_count)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, with the null source last."""
    indexed_sources = with_row_index(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weight = lit([float(value) for value in cycle])[
        (col(ROW_INDEX) % len(cycle)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def _document_key_columns() -> list[Column | str]:
    return ["doc_id", "source", xxhash64("text").alias("text_hash")]


def _compute_source_targets(
    doc_lengths: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute per-source word targets by water-filling, redistributing the shortfall of exhausted sources."""
    sizes = doc_lengths.groupBy("source").agg(F.sum("length").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = checkpoint(
        lookup_join(sizes, positive_weights, "source", match_nulls=True).fillna(
            {"weight": 0.0}
        )
    )
    weight = col("weight")
    capacity = settings.max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= words_per_weight * weight
        remaining_budget = settings.budget_share * F.sum("source_size") - F.sum(
            when(is_exhausted, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_exhausted, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(capacity, words_per_weight * weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _split_into_blocks(streams: DataFrame, block_words: int, epochs: int) -> DataFrame:
    """Return one row per overlap between a document and a block. Duplicate rows are interleaved word by word."""
    end = col("epoch") * col("source_size") + col("running_total")
    start = end - col("length")
    block_start = col("block") * block_words
    first_word = _div(greatest(start, block_start) - start, col("copies"))
    end_word = _div(least(end, block_start + block_words) - start, col("copies"))
    return (
        streams.withColumn("epoch", explode(lit(list(range(epochs)))))
        .withColumn(
            "block",
            explode(sequence(_div(start, block_words), _div(end - 1, block_words))),
        )
        .withColumn("opens_block", block_start >= start)
        .withColumns(
            {
                "first_word": first_word.cast("int"),
                "n_words": (end_word - first_word).cast("int"),
            }
        )
    )


def _select_block(block_words: int, seed: int) -> Column:
    """Map a source's ``turn`` to a block by rotating the epoch's blocks by a seeded offset."""
    first_block, end_block = (
        _div((col("epoch") + n) * col("source_size") + block_words - 1, block_words)
        for n in (0, 1)
    )
    return first_block + pmod(
        col("turn") + F.hash(lit(seed), "source", "epoch"), end_block - first_block
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
