"""Resample documents so that the source mix matches target weights.

A source's sampling rate is its target size divided by its actual size, both in words. Each document is emitted
floor(rate) times, plus once more if the normalized hash of its id is below the fractional part of the rate.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedGroups, RowNumber
from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


class SourceMix:
    """Sampling rates that rebalance the sources in `sizes_df` (`doc_id`, `source`, `size`) to the given weights.

    `weights` maps each source to a weight, defaulting to 0. If it is a sequence, weights are assigned round-robin
    to the sources in code point order, nulls last. Targets sum to `share` times the total size. Each is capped at
    `max_rate` times its source's size, and the excess is redistributed by weight among any uncapped sources.

    In a small source, a few long documents can skew the sample size far from the target. Each source therefore
    tries `n_seeds` seeds, starting at `seed`, and uses the one with the smallest error. Results are deterministic
    regardless of partitioning.

    Null is treated as a regular source. A source with no words has a target and rate of 0. Duplicate rows are
    counted and emitted individually; rows in a source with the same id, including null, get the same sampling
    decision. Empty input returns an empty result.
    """

    def __init__(
        self,
        sizes_df: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_rate: float = 3.0,
        seed: int = 0,
        n_seeds: int = 16,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(weight_values) < 0
            or share < 0
            or max_rate <= 0
            or n_seeds < 1
        ):
            raise ValueError(
                "Give weights and a share of 0 or more, and a positive max_rate and n_seeds"
            )
        sizes_df = truncate_lineage(
            sizes_df.select("doc_id", F.col("source").cast("string"), "size")
        )
        totals_df = sizes_df.groupBy("source").agg(
            F.expr("coalesce(sum(size), 0) AS source_size")
        )
        sources_df = truncate_lineage(
            _assign_weights(truncate_lineage(totals_df), weights)
        )
        uncapped_target = F.col("weight") * _solve_words_per_weight(
            sources_df, share, max_rate
        )
        rates_df = sources_df.withColumns(
            {
                "source_key": _source_key(),
                "target": F.least(
                    uncapped_target, F.col("source_size") * float(max_rate)
                ),
                "rate": F.when(
                    F.expr("source_size > 0"),
                    F.least(uncapped_target / F.col("source_size"), F.lit(max_rate)),
                ),
            }
        ).fillna(0.0, "rate")
        seeds_df = _select_best_seeds(sizes_df, rates_df, range(seed, seed + n_seeds))
        self._rates = LookupTable(rates_df.join(seeds_df, "source_key"), ["source_key"])

    @property
    def sources(self) -> DataFrame:
        """One row per `source`, with its `source_size`, `weight`, `target`, `rate` and `seed`."""
        return self._rates.table.drop("source_key")

    def targets(self, docs_df: DataFrame) -> DataFrame:
        """Add each source's `source_size` and `target` to `docs_df`, replacing existing columns with those names."""
        return self._with_rates(docs_df.drop("source_size", "target")).select(
            "row.*", "source_size", "target"
        )

    def repeat(self, docs_df: DataFrame) -> DataFrame:
        """Emit each row of `docs_df` zero or more times according to its sampling rate, preserving all columns."""
        n_copies = F.floor("rate") + _samples_extra_copy(F.col("seed")).cast("long")
        copies = F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
        return self._with_rates(docs_df).select("row", copies).select("row.*")

    def _with_rates(self, docs_df: DataFrame) -> DataFrame:
        return self._rates.join_to(
            docs_df.select(_source_key(), "doc_id", F.struct("*").alias("row"))
        )


def mix_sources(docs_df: DataFrame, weights: Weights, **mix_options) -> DataFrame:
    """Resample `docs_df` (`doc_id`, `source`, `text`, ...) using a `SourceMix` built from its word counts."""
    return SourceMix(
        docs_df.select("doc_id", "source", word_count().alias("size")),
        weights,
        **mix_options,
    ).repeat(docs_df)


def _source_key() -> Column:
    return F.expr("coalesce(concat('=', source), '') AS source_key")


def _samples_extra_copy(seed: Column) -> Column:
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("string"), seed.cast("long")), 11
    ) / float(1 << 53)
    return uniform < F.col("rate") % 1


def _assign_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = (
            ("" if source is None else f"={source}", float(weight))
            for source, weight in weights.items()
        )
        weight = F.try_element_at(
            F.create_map(*map(F.lit, chain.from_iterable(entries))), _source_key()
        )
        return sources_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    sources_df = sources_df.selectExpr("*", "source IS NULL AS unnamed")
    ranked_df = OrderedGroups(sources_df, [], ["unnamed", "source"]).annotate(
        sources_df, rank=RowNumber()
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked_df.select("source", "source_size", weight.alias("weight"))


def _solve_words_per_weight(
    sources_df: DataFrame, share: float, max_rate: float
) -> float:
    """Compute the target words per unit of weight for uncapped sources, raising it until no more sources are capped."""
    cap = F.col("source_size") * float(max_rate)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        remaining_words, remaining_weight = sources_df.agg(
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def _select_best_seeds(
    sizes_df: DataFrame, rates_df: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    docs_df = sizes_df.select(_source_key(), "doc_id", "size")
    docs_df = LookupTable(
        rates_df.select("source_key", "rate"), ["source_key"]
    ).join_to(docs_df)
    target_extra_words = F.max("rate") % 1 * F.sum("size")

    def compute_sampling_error(seed: int) -> Column:
        sampled_extra_words = F.sum(
            F.when(_samples_extra_copy(F.lit(seed)), F.col("size")).otherwise(0)
        )
        return F.struct(
            F.abs(sampled_extra_words - target_extra_words).alias("miss"),
            F.lit(seed).cast("long").alias("seed"),
        )

    return docs_df.groupBy("source_key").agg(
        F.array_min(F.array(*map(compute_sampling_error, seeds)))["seed"].alias("seed")
    )
