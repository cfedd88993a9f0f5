"""Score texts with a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

In Chinese restaurant process terms, each context (preceding token) has a restaurant whose customers are the tokens
that follow it, and each distinct bigram is a dish. Every table sends a customer to a parent restaurant shared by all
contexts, whose base distribution is uniform over the vocabulary plus one unknown token. Seating arrangements are
drawn by Gibbs sampling, and a token's probability is its mean predictive probability across the samples.

Auxiliary variables parallelize each sweep: given one gamma variable per restaurant and the parent distribution,
dishes are conditionally independent. Each `pair_grid` block resamples the table counts of its bigrams. The key
owners then aggregate those counts, resample the parent and redraw the auxiliary variables. A dish with one customer
always has one table, so only repeated bigrams (*open* dishes) are resampled. Neither the vocabulary nor the model is
broadcast, and only four totals per sweep are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.pair_grid import WORD_BIT, Grid, Pairs, extract_token_pairs
from tillbook.llm.parcels import (
    PARCEL_SCHEMA,
    ParcelGroup,
    Parcel,
    shuffle_and_apply,
    map_parcels,
    pack,
)
from tillbook.llm.seating import sample_table_counts
from tillbook.llm.tasks import (
    coalesce_batches,
    map_batches,
    map_groups,
    split_batches,
    run_bounds,
    repartition_small_input,
    to_arrow_table,
)
from tillbook.llm.texts import text_bytes
from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage, default_settings

BASE_SMOOTHING = 0.1

_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "learned": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
# Token log probabilities are quantized to this step so that their sums don't depend on summation order.
_LOG_STEP = 2.0**-32
# A block with more than this multiple of the mean token count is split across several scoring tasks.
_HOT_BLOCK_FACTOR = 3
# Every training step ends in a checkpoint, after which its shuffle files can be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for the context and parent priors, and settings for the Gibbs sampler."""

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 4
    n_samples: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must be between 0 and 1")
        if min(self.strength, self.parent_strength, self.burn_in, self.n_samples) <= 0:
            raise ValueError("Strengths and numbers of sweeps must be positive")


class _Totals(NamedTuple):
    tokens: int
    words: int
    parent_customers: int
    parent_tables: int


def score_documents(
    docs_df: DataFrame,
    train_filter: Column,
    model: PitmanYor = PitmanYor(),
    task_bytes: int = 12 << 20,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Train on the rows of `docs_df` (`doc_id`, `text`) that match `train_filter`, then score all rows.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Returns `doc_id`,
    `learned`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens`, `base_score` (log10 probability under a
    smoothed unigram model), `score` (log10 probability under this model) and `perplexity` for each row.

    A null or empty text has only the end-of-text token, and a null `train_filter` is treated as false. Duplicate rows
    and rows with a null id are trained on and scored individually. With no training data, every token is unknown and
    scores are 0. Empty input returns an empty result. Other columns are ignored. Results are deterministic regardless
    of partitioning.

    Each task processes `task_bytes` of text at a time, or one longer text, and needs about 20 times that in memory.
    If the total text exceeds `max_fan_out` times `task_bytes`, parcels (shuffle messages) are routed through
    intermediate relays. This does not affect the results.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train_filter, F.lit(False)).alias("learn"),
        text_bytes(),
    )
    n_bytes = texts_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    grid = Grid(max(2, math.ceil(math.sqrt(n_bytes / task_bytes))))
    steps = _TaskSteps(model, grid, task_bytes, has_relays=grid.n_blocks > max_fan_out)
    # Sort so that a retried task produces the same chunks.
    texts_df = repartition_small_input(texts_df).sortWithinPartitions(*texts_df.columns)

    def relay_if_needed(
        relay_fn: Callable[[ParcelGroup], Iterator[Parcel]], parcels_df: DataFrame
    ) -> DataFrame:
        return (
            shuffle_and_apply(relay_fn, parcels_df) if steps.has_relays else parcels_df
        )

    def checkpoint(parcels_df: DataFrame) -> DataFrame:
        return truncate_lineage(parcels_df.coalesce(4 * grid.n_blocks))

    with default_settings(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        counts_df = relay_if_needed(
            steps.relay_counts, map_batches(texts_df, steps.count_pairs, PARCEL_SCHEMA)
        )
        blocks_df = checkpoint(shuffle_and_apply(steps.merge_counts, counts_df))
        repeated_bigrams_df = checkpoint(map_parcels(steps.find_open_dishes, blocks_df))
        owners_df = checkpoint(
            shuffle_and_apply(
                steps.add_margins, map_parcels(steps.send_margins, blocks_df)
            )
        )
        totals, table_count_dfs, samples = _collect_totals(owners_df), [], []
        for sweep in range(model.burn_in + model.n_samples):
            state_df = checkpoint(
                shuffle_and_apply(
                    partial(steps.reseat_parent, sweep, totals),
                    owners_df.filter("kind = 'owner'"),
                    *table_count_dfs,
                )
            )
            totals = _collect_totals(state_df)
            resample_fn = partial(steps.reseat_contexts, sweep + 1, totals)
            table_count_dfs = [
                shuffle_and_apply(
                    resample_fn,
                    repeated_bigrams_df,
                    state_df.filter("kind = 'weights'"),
                )
            ]
            if sweep >= model.burn_in:
                samples.append((state_df, totals))

    states_df = reduce(DataFrame.unionByName, (state_df for state_df, _ in samples))
    marginals_df = shuffle_and_apply(
        steps.answer_blocks,
        owners_df.filter("kind = 'routes'"),
        states_df.filter("kind = 'sample'"),
    )
    model_df = blocks_df.unionByName(marginals_df).unionByName(
        states_df.filter("kind = 'seating'")
    )
    tokens_df = relay_if_needed(
        steps.relay_tokens, map_batches(texts_df, steps.send_tokens, PARCEL_SCHEMA)
    )
    salted_df = _split_skewed_blocks(blocks_df, model_df, tokens_df)
    partial_scores_df = shuffle_and_apply(
        partial(steps.score_tokens, [totals for _, totals in samples]),
        salted_df,
        keys=("to", "slice"),
    )
    scores_df = map_groups(
        relay_if_needed(steps.relay_scores, partial_scores_df),
        ["to"],
        _aggregate_document_scores,
        _SCORES_SCHEMA,
    )
    return scores_df.selectExpr(
        "*",
        f"{totals.tokens}L AS train_tokens",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _collect_totals(parcels_df: DataFrame) -> _Totals:
    return _Totals(
        *parcels_df.selectExpr(
            *(f"coalesce(sum(get(totals, {i})), 0)" for i in range(4))
        ).first()
    )


def _split_skewed_blocks(
    blocks_df: DataFrame, model_df: DataFrame, tokens_df: DataFrame
) -> DataFrame:
    """Salt the tokens of blocks skewed by a frequent bigram into slices, replicating the block's model to each."""
    sizes_df = truncate_lineage(blocks_df.selectExpr("to", "totals[0] AS n_tokens"))
    skew_threshold = _HOT_BLOCK_FACTOR * (
        sizes_df.agg(F.avg("n_tokens")).first()[0] or 1
    )
    hot_blocks = LookupTable(
        sizes_df.select(
            "to", F.ceil(F.col("n_tokens") / skew_threshold).alias("n_slices")
        ).filter("n_slices > 1"),
        ["to"],
    )
    replicated_df = hot_blocks.join_to(model_df, "left").withColumn(
        "slice", F.expr("explode(sequence(0, coalesce(n_slices, 1) - 1))")
    )
    salted_df = hot_blocks.join_to(tokens_df, "left").withColumn(
        "slice", F.expr("pmod(xxhash64(sender), coalesce(n_slices, 1))")
    )
    return replicated_df.unionByName(salted_df).drop("n_slices")


@dataclass(frozen=True)
class _TaskSteps:
    """Executor-side steps, in execution order. A *chunk* is the batch of texts that a task processes at one time."""

    model: PitmanYor
    grid: Grid
    chunk_bytes: int
    has_relays: bool

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send each chunk's bigram counts to the blocks: positive for training rows, negative for score-only rows."""
        for chunk_id, chunk in self._chunks(batches):
            is_train = chunk["learn"].to_numpy(zero_copy_only=False)
            parcels = []
            for receiver, tokens in self._first_stops(
                chunk_id, extract_token_pairs(chunk["text"])[1]
            ):
                bounds = run_bounds(tokens.rows, tokens.columns)
                train_counts = np.add.reduceat(
                    is_train[tokens.values], bounds[:-1], dtype=np.int32
                )
                counts = np.stack(
                    [train_counts, train_counts - np.diff(bounds)],
                    axis=1,
                    dtype=np.int32,
                ).ravel()
                starts = np.repeat(bounds[:-1], 2)[counts != 0]
                bigram_counts = Pairs(
                    tokens.keys,
                    tokens.rows[starts],
                    tokens.columns[starts],
                    counts[counts != 0],
                )
                parcels.append(
                    Parcel("counts", receiver, chunk_id, bigram_counts.packed())
                )
            yield from to_arrow_table(parcels, PARCEL_SCHEMA).to_batches()

    def relay_counts(self, inbox: ParcelGroup) -> Iterator[Parcel]:
        for block, counts in self.grid.split(
            Pairs.joined([Pairs.of(parcel) for parcel in inbox["counts"]])
        ):
            yield Parcel("counts", block, inbox.address, counts.packed())

    def merge_counts(self, inbox: ParcelGroup) -> Iterator[Parcel]:
        counts = Pairs.joined([Pairs.of(parcel) for parcel in inbox["counts"]])
        yield Parcel(
            "block",
            inbox.address,
            0,
            counts.summed().packed(),
            [np.abs(counts.values).sum()],
        )

    def find_open_dishes(self, block: Parcel) -> Iterator[Parcel]:
        """Filter a block to its repeated bigrams, dropping unused keys and replacing the rest with their owner ids."""
        bigrams = Pairs.of(block)
        is_repeated = bigrams.values > 1
        is_key_used = bigrams.margins(is_repeated) > 0
        key_indices = np.cumsum(is_key_used) - 1
        rows = key_indices[bigrams.rows[is_repeated]]
        columns = key_indices[bigrams.columns[is_repeated]]
        if is_repeated.any():
            repeated_bigrams = Pairs(
                self.grid.owners(bigrams.keys[is_key_used]),
                rows,
                columns,
                bigrams.values[is_repeated],
            )
            yield Parcel("open", block.to, 0, repeated_bigrams.packed())

    def send_margins(self, block: Parcel) -> Iterator[Parcel]:
        """Send a block's per-key marginals to the owners: token count, bigram count and whether any bigram repeats."""
        bigrams = Pairs.of(block)
        marginals = (
            bigrams.margins(bigrams.values),
            bigrams.margins(),
            bigrams.margins(bigrams.values > 1) > 0,
        )
        return _split_by_receiver(
            "margins",
            block.to,
            self.grid.owners(bigrams.keys),
            bigrams.keys,
            *marginals,
        )

    def add_margins(self, inbox: ParcelGroup) -> Iterator[Parcel]:
        """Aggregate an owner's marginals and record which ones each block needs, so keys never have to be resent."""
        parts = [parcel.open() for parcel in inbox["margins"]]
        block_ids = np.repeat(
            [parcel.sender for parcel in inbox["margins"]],
            [len(part[0]) for part in parts],
        )
        keys, token_counts, n_bigrams, has_repeats = map(np.concatenate, zip(*parts))
        key_indices = np.unique(keys, return_inverse=True)[1]
        token_counts, n_bigrams = (
            np.bincount(key_indices, values).astype(np.int64)
            for values in (token_counts, n_bigrams)
        )
        n_known = np.count_nonzero(token_counts)
        totals = self._reported(
            inbox.address, token_counts, n_known, n_bigrams, n_known
        )
        yield Parcel(
            "owner",
            inbox.address,
            0,
            pack(
                token_counts,
                n_bigrams,
                block_ids[has_repeats],
                key_indices[has_repeats],
            ),
            totals,
        )
        yield Parcel(
            "routes",
            inbox.address,
            0,
            pack(token_counts, n_bigrams, block_ids, key_indices),
        )

    def reseat_parent(
        self, sweep: int, prev_totals: _Totals, inbox: ParcelGroup
    ) -> Iterator[Parcel]:
        """Resample an owner's state from the latest table counts and send per-key new-table weights to the blocks."""
        yield from inbox["seating"]
        if not inbox["owner"]:
            return
        token_counts, n_bigrams, block_ids, key_indices = inbox.joined("owner")
        extra_tables = np.zeros_like(n_bigrams)
        if inbox["tables"]:
            np.add.at(extra_tables, key_indices, *inbox.joined("tables"))
        table_counts = n_bigrams + extra_tables
        model = self.model
        rng = np.random.default_rng([model.seed, sweep, 1, inbox.address])
        if self.grid.owns_words(inbox.address):
            discount = model.parent_discount
            # Use a shared seed so that all owners draw the same auxiliary variable for the parent.
            shared_rng = np.random.default_rng([model.seed, sweep])
            new_table_weight = (
                discount
                * shared_rng.gamma(
                    model.parent_strength / discount + prev_totals.parent_tables
                )
                / (prev_totals.words + 1)
            )
            parent_tables = sample_table_counts(
                table_counts, new_table_weight, discount, rng
            )
            # Approximate each word's share of the mass not assigned to any table, matching its mean and variance.
            residual_mass = rng.gamma(
                new_table_weight / (1 - discount), 1 - discount, len(table_counts)
            )
            weights = rng.gamma(table_counts - discount * parent_tables) + residual_mass
        else:
            parent_tables = np.zeros_like(table_counts)
            weights = model.discount * rng.gamma(
                model.strength / model.discount + table_counts
            )
        totals = self._reported(
            inbox.address,
            token_counts,
            np.count_nonzero(token_counts),
            table_counts,
            parent_tables,
        )
        yield Parcel(
            "sample", inbox.address, sweep, pack(extra_tables, parent_tables), totals
        )
        yield from _split_by_receiver(
            "weights", inbox.address, block_ids, weights[key_indices].astype(np.float32)
        )

    def reseat_contexts(
        self, sweep: int, prev_totals: _Totals, inbox: ParcelGroup
    ) -> Iterator[Parcel]:
        """Resample table counts for a block's repeated bigrams and send counts beyond one per bigram to the owners."""
        bigrams, (factors,) = Pairs.of(inbox["open"][0]), inbox.joined("weights")
        weights = factors[bigrams.rows].astype(np.float64) * factors[bigrams.columns]
        weights /= self.model.parent_strength + prev_totals.parent_customers
        rng = np.random.default_rng([self.model.seed, sweep, 2, inbox.address])
        extra_tables = (
            sample_table_counts(bigrams.values, weights, self.model.discount, rng) - 1
        )
        yield Parcel("seating", inbox.address, sweep, pack(extra_tables))
        yield from _split_by_receiver(
            "tables", inbox.address, bigrams.keys, bigrams.margins(extra_tables)
        )

    def answer_blocks(self, inbox: ParcelGroup) -> Iterator[Parcel]:
        """Send each block the owner's aggregated marginals for its keys, with the table counts from every sample."""
        token_counts, n_bigrams, block_ids, key_indices = inbox.joined("routes")
        sampled_tables = (
            np.stack(arrays, axis=1)
            for arrays in zip(*(parcel.open() for parcel in inbox["sample"]))
        )
        marginals = token_counts, n_bigrams, *sampled_tables
        for start, stop in pairwise(run_bounds(block_ids)):
            yield Parcel(
                "sums",
                block_ids[start],
                inbox.address,
                pack(*(values[key_indices[start:stop]] for values in marginals)),
            )

    def send_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send all of each chunk's tokens to the blocks for scoring."""
        for chunk_id, chunk in self._chunks(batches):
            n_tokens, tokens = extract_token_pairs(chunk["text"])
            columns = (
                chunk["doc_id"].fill_null(0),
                chunk["doc_id"].is_null(),
                chunk["learn"],
            )
            doc_metadata = pack(
                *(column.to_numpy(zero_copy_only=False) for column in columns), n_tokens
            )
            parcels = [
                Parcel("tokens", receiver, chunk_id, part.packed())
                for receiver, part in self._first_stops(chunk_id, tokens)
            ]
            yield from to_arrow_table(
                [*parcels, self._note_to_self("documents", chunk_id, doc_metadata)],
                PARCEL_SCHEMA,
            ).to_batches()

    def relay_tokens(self, inbox: ParcelGroup) -> Iterator[Parcel]:
        """Merge tokens from multiple chunks, reindex their documents as one chunk and forward them to the blocks."""
        yield from inbox["documents"]
        parts, origins, n_docs = [], [], 0
        for parcel in inbox["tokens"]:
            tokens = Pairs.of(parcel)
            doc_indices, inverse = np.unique(tokens.values, return_inverse=True)
            parts.append(tokens._replace(values=n_docs + inverse))
            origins.append((np.full(len(doc_indices), parcel.sender), doc_indices))
            n_docs += len(doc_indices)
        if parts:
            yield self._note_to_self(
                "origins", inbox.address, pack(*map(np.concatenate, zip(*origins)))
            )
            for block, tokens in self.grid.split(Pairs.joined(parts)):
                yield Parcel("tokens", block, inbox.address, tokens.packed())

    def score_tokens(
        self, samples: Sequence[_Totals], inbox: ParcelGroup
    ) -> Iterator[Parcel]:
        """Score the tokens in a block and send per-document partial sums back to their chunks."""
        yield from (
            parcel._replace(to=parcel.sender)
            for parcel in inbox["documents"] + inbox["origins"]
        )
        if not inbox["tokens"]:
            return
        model = self.model
        bigrams = Pairs.of(inbox["block"][0])
        token_counts, n_bigrams, extra_tables, parent_tables = inbox.joined("sums")
        table_counts = n_bigrams[:, None] + extra_tables.reshape(-1, len(samples))
        factors = self._backoff_factors(
            samples,
            bigrams.keys,
            token_counts,
            table_counts,
            parent_tables.reshape(table_counts.shape),
        )
        mean_tables = np.ones(len(bigrams.values))
        for seating in inbox["seating"]:
            mean_tables[bigrams.values > 1] += seating.open()[0] / len(samples)
        discounted_probs = (bigrams.values - model.discount * mean_tables) / (
            model.strength + token_counts[bigrams.rows]
        )
        # Append a sentinel cell that sorts last, so lookups of unseen bigrams stay in bounds.
        discounted_probs = np.append(discounted_probs, 0)
        cells = np.append(bigrams.cells(), np.iinfo(np.int64).max)
        unigram_log_probs = _quantized_log10(
            (token_counts + BASE_SMOOTHING)
            / (samples[0].tokens + BASE_SMOOTHING * (samples[0].words + 1))
        )

        for parcel in inbox["tokens"]:
            tokens = Pairs.of(parcel).within(bigrams.keys)
            positions = np.searchsorted(cells, query_cells := tokens.cells())
            backoff_sums = np.einsum(
                "ts,ts->t",
                factors.take(tokens.rows, 0),
                factors.take(tokens.columns, 0),
            )
            probs = discounted_probs[positions] * (
                cells[positions] == query_cells
            ) + backoff_sums / len(samples)
            metrics = (
                None,
                token_counts[tokens.columns] > 0,
                unigram_log_probs[tokens.columns],
                _quantized_log10(probs),
            )
            sums = np.stack([np.bincount(tokens.values, metric) for metric in metrics])
            doc_indices = np.flatnonzero(sums[0])
            yield _make_scores_parcel(
                parcel.sender, inbox.address, doc_indices, sums[:, doc_indices]
            )

    def relay_scores(self, inbox: ParcelGroup) -> Iterator[Parcel]:
        """Sum the blocks' partial scores and forward them to each chunk under its original document indices."""
        yield from inbox["documents"]
        if inbox["origins"]:
            chunk_ids, doc_indices = inbox.joined("origins")
            sums = _sum_scores(inbox, len(doc_indices))
            for start, stop in pairwise(run_bounds(chunk_ids)):
                yield _make_scores_parcel(
                    chunk_ids[start],
                    inbox.address,
                    doc_indices[start:stop],
                    sums[:, start:stop],
                )

    def _chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        chunks = split_batches(
            coalesce_batches(batches, self.chunk_bytes * 3 // 4), self.chunk_bytes
        )
        return enumerate(chunks, TaskContext.get().partitionId() << 32)

    def _first_stops(self, chunk_id: int, tokens: Pairs) -> Iterator[tuple[int, Pairs]]:
        """Partition a chunk's tokens by destination block or relay."""
        for part_id, part in self.grid.split(tokens, by_diagonal=self.has_relays):
            fraction = len(part.values) / len(tokens.values)
            yield (
                self.grid.relay(part_id, chunk_id, fraction)
                if self.has_relays
                else part_id
            ), part

    def _note_to_self(self, kind: str, sender: int, payload: bytes) -> Parcel:
        """Build a pass-through parcel that an arbitrary block returns to the sender along with the scores."""
        return Parcel(kind, hash((sender, 0)) % self.grid.n_blocks, sender, payload)

    def _backoff_factors(
        self,
        samples: Sequence[_Totals],
        keys: np.ndarray,
        token_counts: np.ndarray,
        table_counts: np.ndarray,
        parent_tables: np.ndarray,
    ) -> np.ndarray:
        """Return, per key and sample, a context's new-table probability or a word's probability under the parent."""
        model = self.model
        _, n_words, total_customers, total_tables = np.array(samples).T
        uniform_mass = (
            model.parent_strength + model.parent_discount * total_tables
        ) / (n_words + 1)
        parent_probs = (
            table_counts - model.parent_discount * parent_tables + uniform_mass
        ) / (model.parent_strength + total_customers)
        new_table_probs = (model.strength + model.discount * table_counts) / (
            model.strength + token_counts[:, None]
        )
        return np.where((keys >= WORD_BIT)[:, None], parent_probs, new_table_probs)

    def _reported(self, owner: int, *counts: np.ndarray | int) -> list[int]:
        """Return an owner's contribution to `_Totals`."""
        return (
            [int(np.sum(count)) for count in counts]
            if self.grid.owns_words(owner)
            else []
        )


def _split_by_receiver(
    kind: str, sender: int, receivers: np.ndarray, *arrays: np.ndarray
) -> Iterator[Parcel]:
    """Yield one parcel per run of equal `receivers`, containing the matching slice of each array."""
    for start, stop in pairwise(run_bounds(receivers)):
        yield Parcel(
            kind,
            receivers[start],
            sender,
            pack(*(values[start:stop] for values in arrays)),
        )


def _quantized_log10(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probs) / _LOG_STEP) * _LOG_STEP


def _make_scores_parcel(
    receiver: int, sender: int, doc_indices: np.ndarray, sums: np.ndarray
) -> Parcel:
    """Pack `sums`, which has one column per document: token count, known token count and both log probabilities."""
    return Parcel(
        "scores",
        receiver,
        sender,
        pack(np.diff(doc_indices, prepend=0), *sums[:2].astype(np.int64), *sums[2:]),
    )


def _sum_scores(inbox: ParcelGroup, n_docs: int) -> np.ndarray:
    sums = np.zeros((4, n_docs))
    for parcel in inbox["scores"]:
        index_deltas, *metrics = parcel.open()
        sums[:, np.cumsum(index_deltas)] += metrics
    return sums


def _aggregate_document_scores(rows: pa.Table) -> pa.Table:
    inbox = ParcelGroup(rows)
    doc_ids, is_null_id, is_train, n_tokens = inbox.joined("documents")
    n_scored, n_known, base_score, score = _sum_scores(inbox, len(doc_ids))
    if not np.array_equal(n_scored, n_tokens):
        raise RuntimeError("The documents changed while they were being scored")
    columns = [
        pa.array(doc_ids, mask=is_null_id),
        is_train,
        n_tokens,
        n_known.astype(np.int64),
        base_score,
        score,
    ]
    return pa.table(columns, schema=_SCORES_SCHEMA)
