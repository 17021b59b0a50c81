"""A hierarchical Pitman-Yor bigram language model (Teh, 2006) trained on the full corpus without pruning.

In the Chinese restaurant representation, each word has a context restaurant whose customers are the tokens
that follow it. Each of its tables adds one customer to a shared parent restaurant, which backs off to a
uniform distribution. A Gibbs sweep resamples the parent, sharded by word, and then all context restaurants,
sharded by bigram. The two levels exchange only per-word aggregates. Singleton bigrams always have exactly
one table, so they are excluded from the sweeps.

Texts are processed in blocks, and words and bigrams are deduplicated within each block before the shuffle.
Tokens are ASCII-lowercased words followed by an end-of-sequence (EOS) token, which is also the context of a
document's first word. Words and bigrams are keyed by 56-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from salesmill.llm.arrays import (
    SLICE_BYTES,
    TokenizedBatch,
    bounded_slices,
    group_sums,
    hash_sequence,
    run_start_mask,
    sanitize_text,
)
from salesmill.llm.bundles import (
    SCHEMA,
    Handler,
    RecordType,
    map_by_address,
    map_by_row,
    assign_shards,
)
from salesmill.llm.seating import PitmanYor
from salesmill.scratch import ScratchTable

_KEY_BITS = np.uint64(0xFFFF_FFFF_FFFF_FF00)

# Training records. ``served`` counts tables with the word as their dish; ``hosted`` counts tables in its restaurant.
_COUNTS = RecordType(
    "counts", {"context": "u8", "word": "u8", "count": "u4"}, "context"
)
_REPEATS = RecordType(
    "repeats",
    {"context": "u8", "word": "u8", "count": "i8", "mean_tables": "f4"},
    "context",
)
_TALLIES = RecordType("tallies", {"key": "u8", "served": "i8", "hosted": "i8"}, "key")
_WORDS = RecordType(
    "words",
    _TALLIES.fields | {"count": "i8", "share": "f8", "mean_hosted": "f8"},
    "key",
)
_RATES = RecordType("rates", {"dish": "f4", "restaurant": "f4"})
_TOTALS = RecordType(
    "totals", {"singles": "i8", "tables": "i8", "tokens": "i8", "words": "i8"}
)
_PAIRS = RecordType("pairs", {"key": "u8", "mass": "f4"}, "key")
# Scoring records. A block has one record per token, where ``word`` indexes the block's sorted ``key`` values.
# The keys and document ids populate only the leading records.
_BLOCKS = RecordType(
    "blocks", {"word": "u4", "key": "u8", "doc_id": "i8", "no_id": "?"}
)
_KEYS = RecordType("keys", {"key": "u8"}, "key")
_PAIR_STATS = RecordType("pair_facts", {"mass": "f4"})
_WORD_STATS = RecordType(
    "word_facts", {"count": "i8", "share": "f4", "mean_hosted": "f4"}
)


@dataclass(frozen=True)
class SamplerSettings:
    """Gibbs sampler settings. Estimates are averaged over ``samples`` sweeps after ``burn_in``.

    ``block_tokens`` and ``text_bytes_per_shard`` bound per-task memory.
    """

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.7, strength=100.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    block_tokens: int = 1_500_000
    text_bytes_per_shard: int = 6 << 20

    def weight(self, sweep: int) -> float:
        """Return the sweep's weight in the sample averages, which is zero during burn-in."""
        return (sweep >= self.burn_in) / self.samples


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model and its totals. Its DataFrames are stored in the shared scratch directory until the application ends."""

    settings: SamplerSettings
    shards: int
    pairs: DataFrame
    words: DataFrame
    tokens: int
    vocabulary_size: int
    unseen_probability: float


def fit_language_model(
    docs: DataFrame, settings: SamplerSettings = SamplerSettings()
) -> LanguageModel:
    """Fit the model on all tokens in ``text``. Null text is treated as empty, and rows are not deduplicated."""
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    sampler = _Sampler(settings, math.ceil(text_bytes / settings.text_bytes_per_shard))
    counts = docs.select(sanitize_text("text"), lit(0).cast("long")).mapInArrow(
        sampler.count_pairs, SCHEMA
    )
    context_state = parent_state = ScratchTable(
        map_by_address(sampler.seat_first, counts), "kind"
    )
    singleton_pairs = context_state.part(_PAIRS.kind)
    singleton_tables = _collect_totals(context_state).singles

    rng = np.random.default_rng(settings.seed)
    parent_rate = None
    unseen = 0.0
    mean_unseen = 0.0
    for sweep in range(settings.burn_in + settings.samples):
        if sweep:
            context_state = _run_fit_step(
                partial(sampler.reseat_contexts, sweep, unseen),
                (context_state, _REPEATS),
                (parent_state, _RATES),
            )
        denominator = (
            settings.parent.strength
            + singleton_tables
            + _collect_totals(context_state).tables
        )
        resample_parent = partial(
            sampler.reseat_parent, sweep, denominator, parent_rate
        )
        parent_state = _run_fit_step(
            resample_parent, (parent_state, _WORDS), (context_state, _TALLIES)
        )
        totals = _collect_totals(parent_state)
        parent_rate = settings.parent.draw_rates(totals.tables, rng) / (
            totals.words + 1
        )
        unseen = (
            settings.parent.backoff(totals.tables) / denominator / (totals.words + 1)
        )
        mean_unseen += settings.weight(sweep) * unseen

    repeated_pairs = _run_fit_step(
        sampler.average_pairs, (context_state, _REPEATS)
    ).rows
    model_dfs = singleton_pairs.unionByName(repeated_pairs), parent_state.part(
        _WORDS.kind
    )
    return LanguageModel(
        settings, sampler.shards, *model_dfs, totals.tokens, totals.words, mean_unseen
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's integer ``doc_id``, log10 probability (``score``) and ``perplexity``.

    A token's probability interpolates the context and parent predictions, each averaged over the Gibbs
    samples. ``n_tokens`` includes the EOS token, ``n_known`` counts the tokens seen in training, and
    ``unigram_score`` is the log10 probability under a unigram baseline with add-one smoothing.

    Texts are not truncated, and null or blank text is scored as a single EOS token. Null and duplicate ids
    are preserved, and other columns are ignored. A model fitted on an empty corpus assigns probability 1
    to every token.
    """
    texts = docs.select(sanitize_text("text"), col("doc_id").cast("long"))
    blocks = ScratchTable(
        texts.mapInArrow(partial(_encode_blocks, model.settings.block_tokens), SCHEMA)
    ).rows
    pair_keys, word_keys = (
        map_by_row(partial(request_fn, model.shards), blocks)
        for request_fn in (_request_pair_stats, _request_word_stats)
    )
    pair_stats = ScratchTable(
        map_by_address(
            partial(_serve_lookups, _PAIRS, _PAIR_STATS), pair_keys, model.pairs
        )
    ).rows
    word_stats = ScratchTable(
        map_by_address(
            partial(_serve_lookups, _WORDS, _WORD_STATS), word_keys, model.words
        )
    ).rows

    unigram_denominator = model.tokens + model.vocabulary_size + 1
    score_fn = partial(
        _score_block,
        model.settings.contexts,
        model.unseen_probability,
        unigram_denominator,
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scores = map_by_address(score_fn, blocks, pair_stats, word_stats, schema=schema)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _run_fit_step(
    handler: Handler, *inputs: tuple[ScratchTable, RecordType]
) -> ScratchTable:
    """Run one training step, then discard the input partitions it consumed."""
    result = ScratchTable(
        map_by_address(
            handler, *(table.part(record_type.kind) for table, record_type in inputs)
        ),
        "kind",
    )
    for table, record_type in inputs:
        table.discard(record_type.kind)
    return result


def _collect_totals(table: ScratchTable) -> Row:
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in _TOTALS.fields]
    return _TOTALS.unbundled(table.part(_TOTALS.kind)).agg(*sums).first()


@dataclass(frozen=True)
class _Sampler:
    """The training steps. Sampling is seeded by sweep and shard, so task retries are deterministic."""

    settings: SamplerSettings
    shards: int

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, keys, word_indices in _read_blocks(self.settings.block_tokens, batches):
            pairs, counts = np.unique(
                np.roll(word_indices, 1) * len(keys) + word_indices, return_counts=True
            )
            context = keys[pairs // len(keys)]
            word = keys[pairs % len(keys)]
            records = _COUNTS.records(
                len(pairs), context=context, word=word, count=counts
            )
            yield _COUNTS.bundle(
                records, assign_shards(hash_sequence(context, word), self.shards)
            )

    def seat_first(self, shard: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Sum a shard's bigram counts, finalize singletons, and initialize the rest to their expected table counts."""
        partial_counts = _COUNTS.read(rows)
        hashes = hash_sequence(partial_counts["context"], partial_counts["word"])
        _, first_indices, pair_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        context = partial_counts["context"][first_indices]
        word = partial_counts["word"][first_indices]
        count = np.bincount(pair_indices, partial_counts["count"])
        is_singleton = count == 1
        discount = self.settings.contexts.discount
        yield _bundle_pair_masses(
            shard, context[is_singleton], word[is_singleton], 1 - discount
        )

        keys, sums = _sums_by_word(context, word, is_singleton, count)
        yield _WORDS.bundle(
            _WORDS.records(len(keys), key=keys, **sums),
            assign_shards(keys, self.shards),
        )
        repeats = _REPEATS.records(len(count), context=context, word=word, count=count)[
            ~is_singleton
        ]
        repeats = repeats.take(np.argsort(repeats["context"], kind="stable"))
        yield _TOTALS.bundle(_TOTALS.records(1, singles=is_singleton.sum()), shard)
        yield from self._seated(
            0, shard, repeats, np.rint(repeats["count"] ** discount)
        )

    def reseat_parent(
        self,
        sweep: int,
        denominator: float,
        rate: float | None,
        shard: int,
        rows: pa.Table,
    ) -> Iterator[pa.RecordBatch]:
        """Resample the parent's table counts from the context tallies, and send new per-word rates back to each shard."""
        contexts = self.settings.contexts
        parent = self.settings.parent
        rng = np.random.default_rng([self.settings.seed, sweep, shard, 0])
        partial_stats = _WORDS.read(rows)
        tallies = _TALLIES.read(rows)
        keys, key_indices = np.unique(partial_stats["key"], return_inverse=True)
        sums = {
            name: np.bincount(key_indices, partial_stats[name])
            for name in _WORDS.fields
            if name != "key"
        }
        tally_indices = np.searchsorted(keys, tallies["key"])
        word_tables, context_tables = (
            sums[name] + np.bincount(tally_indices, tallies[name], len(keys))
            for name in ("served", "hosted")
        )

        parent_tables = (
            parent.draw_tables(word_tables, rate, rng) if rate else np.ones(len(keys))
        )
        discounted_prob = (word_tables - parent.discount * parent_tables) / denominator
        sums["share"] += self.settings.weight(sweep) * discounted_prob
        sums["mean_hosted"] += self.settings.weight(sweep) * context_tables
        yield _WORDS.bundle(_WORDS.records(len(keys), key=keys, **sums), shard)
        rates = _RATES.records(
            len(tally_indices),
            dish=discounted_prob[tally_indices],
            restaurant=contexts.draw_rates(context_tables, rng)[tally_indices],
        )
        yield _RATES.bundle(rates, _TALLIES.senders(rows), shard)
        totals = _TOTALS.records(
            1, tables=parent_tables.sum(), tokens=sums["count"].sum(), words=len(keys)
        )
        yield _TOTALS.bundle(totals, shard)

    def reseat_contexts(
        self, sweep: int, unseen: float, shard: int, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([self.settings.seed, sweep, shard, 1])
        repeats = _REPEATS.read(rows)
        rates = _RATES.read(rows)
        _, (context_indices, word_indices) = _factorize_hashes(
            np.array([repeats["context"], repeats["word"]])
        )
        dish_rates = rates["restaurant"][context_indices] * (
            rates["dish"][word_indices].astype(np.float64) + unseen
        )
        table_counts = self.settings.contexts.draw_tables(
            repeats["count"], dish_rates, rng
        )
        return self._seated(sweep, shard, repeats, table_counts)

    def average_pairs(self, shard: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        repeats = _REPEATS.read(rows)
        masses = (
            repeats["count"] - self.settings.contexts.discount * repeats["mean_tables"]
        )
        yield _bundle_pair_masses(shard, repeats["context"], repeats["word"], masses)

    def _seated(
        self, sweep: int, shard: int, repeats: np.ndarray, table_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        repeats["mean_tables"] += self.settings.weight(sweep) * table_counts
        yield _REPEATS.bundle(repeats, shard)
        keys, sums = _sums_by_word(repeats["context"], repeats["word"], table_counts)
        yield _TALLIES.bundle(
            _TALLIES.records(len(keys), key=keys, **sums),
            assign_shards(keys, self.shards),
            shard,
        )
        yield _TOTALS.bundle(_TOTALS.records(1, tables=table_counts.sum()), shard)


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input's index into them. Deduplicates before sorting."""
    encoded = pa.array(hashes.ravel()).dictionary_encode()
    keys, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return keys, inverse[encoded.indices.to_numpy()].reshape(hashes.shape)


def _sums_by_word(
    context: np.ndarray,
    word: np.ndarray,
    table_counts: np.ndarray,
    count: np.ndarray | None = None,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    keys, (context, word) = _factorize_hashes(np.array([context, word]))
    sums = {
        "served": np.bincount(word, table_counts, len(keys)),
        "hosted": np.bincount(context, table_counts, len(keys)),
    }
    return keys, (
        sums if count is None else sums | {"count": np.bincount(word, count, len(keys))}
    )


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return hash_sequence(context, word) & _KEY_BITS


def _bundle_pair_masses(
    shard: int, context: np.ndarray, word: np.ndarray, mass: np.ndarray | float
) -> pa.RecordBatch:
    return _PAIRS.bundle(
        _PAIRS.records(len(word), key=_pair_keys(context, word), mass=mass), shard
    )


def _read_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield blocks of whole documents as (document ids, sorted word hashes, each token's index into the hashes).

    The EOS token has hash 0, so it sorts first. Every block ends with EOS, so rolling the tokens by one gives their contexts.
    """
    doc_ids, hashes = [], []
    for batch in batches:
        for row_slice in bounded_slices(batch[0], min(block_tokens, SLICE_BYTES)):
            words = TokenizedBatch(batch[0][row_slice])
            doc_ids.append(batch[1][row_slice])
            hashes.append(words.padded(words.hashes() & _KEY_BITS, 1))
            if sum(map(len, hashes)) >= block_tokens:
                yield pa.concat_arrays(doc_ids), *_factorize_hashes(
                    np.concatenate(hashes)
                )
                doc_ids, hashes = [], []
    if doc_ids:
        yield pa.concat_arrays(doc_ids), *_factorize_hashes(np.concatenate(hashes))


def _encode_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_address = TaskContext.get().partitionId() << 32
    for address, (doc_ids, keys, word_indices) in enumerate(
        _read_blocks(block_tokens, batches), first_address
    ):
        block = _BLOCKS.records(len(word_indices), word=word_indices)
        block["key"][: len(keys)] = keys
        block["doc_id"][: len(doc_ids)] = doc_ids.fill_null(0)
        block["no_id"][: len(doc_ids)] = doc_ids.is_null()
        yield _BLOCKS.bundle(block, address)


def _token_pair_keys(block: np.ndarray) -> np.ndarray:
    token_hashes = block["key"][block["word"]]
    return _pair_keys(np.roll(token_hashes, 1), token_hashes)


def _request_pair_stats(
    shards: int, address: int, row: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    keys = np.sort(_token_pair_keys(_BLOCKS.read(row)))
    keys = keys[run_start_mask(keys)]
    yield _KEYS.bundle(
        _KEYS.records(len(keys), key=keys), assign_shards(keys, shards), address
    )


def _request_word_stats(
    shards: int, address: int, row: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    block = _BLOCKS.read(row)
    keys = block["key"][: block["word"].max() + 1]
    yield _KEYS.bundle(
        _KEYS.records(len(keys), key=keys), assign_shards(keys, shards), address
    )


def _serve_lookups(
    table: RecordType, answer: RecordType, shard: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Look up the keys each block requested, with zeros for missing keys. Responses match requests by position."""
    entries = table.read(rows)
    requested_keys = _KEYS.read(rows)["key"]
    stats = answer.records(len(requested_keys))
    if len(entries):
        order = np.argsort(entries["key"], kind="stable")
        entry_indices = order[
            np.searchsorted(entries["key"][order], requested_keys).clip(
                max=len(entries) - 1
            )
        ]
        for name in answer.fields:
            stats[name] = entries[name][entry_indices] * (
                entries["key"][entry_indices] == requested_keys
            )
    yield answer.bundle(stats, _KEYS.senders(rows), shard)


def _score_block(
    contexts: PitmanYor, unseen: float, outcomes: int, _: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    block = _BLOCKS.read(rows)
    word_stats = _WORD_STATS.read(rows)
    count, discounted_prob, context_tables = (
        word_stats[name].astype(np.float64)
        for name in ("count", "share", "mean_hosted")
    )
    word_indices = block["word"].astype(np.int64)
    context_indices = np.roll(word_indices, 1)
    mass = _PAIR_STATS.read(rows)["mass"][
        np.unique(_token_pair_keys(block), return_inverse=True)[1]
    ]
    token_probs = (
        mass
        + contexts.backoff(context_tables)[context_indices]
        * (discounted_prob + unseen)[word_indices]
    )
    token_probs /= (contexts.strength + count)[context_indices]

    offsets = np.append(0, np.flatnonzero(word_indices == 0) + 1)
    documents = block[: len(offsets) - 1]
    yield pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["no_id"].copy()
            ),
            "n_tokens": np.diff(offsets),
            "n_known": group_sums((count > 0)[word_indices], offsets),
            "unigram_score": group_sums(
                np.log10((count + 1) / outcomes)[word_indices], offsets
            ),
            "score": group_sums(np.log10(token_probs), offsets),
        }
    )
