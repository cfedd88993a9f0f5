"""Two-stage language identification: predict the language family, then the language within it.

Both stages use linear SVMs over hashed character n-grams of the full text. One-vs-rest classifiers select the
family. Within that family, one-vs-one classifiers vote on the language, so each can focus on the features that
distinguish two closely related languages.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.tasks import (
    map_batches,
    map_groups,
    split_batches,
    set_default_arrow_batch_size,
    ship_package,
    repartition_small_input,
    to_arrow_table,
)
from tillbook.llm.texts import (
    END_OF_TEXT,
    SPACE,
    NormalizedTexts,
    decode_texts,
    extend_hashes,
    text_bytes,
)
from tillbook.operators.ranking import top_per_group

UNDETERMINED = "und"

# Language families by ISO 639-1 code. Unlisted languages are grouped into the "other" family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
        "yi",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": (
        "bn",
        "fa",
        "gu",
        "hi",
        "ku",
        "mr",
        "ne",
        "pa",
        "ps",
        "si",
        "tg",
        "ur",
    ),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "bantu": ("rw", "sn", "sw", "xh", "zu"),
}

_FEATURE_BITS = 15
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_GRAM = 4
# At four bytes per weight, this caps the broadcast model at 256 MiB.
MAX_CLASSIFIERS = 2048

_EXCERPT_CHARS = 60
_CHUNK_BYTES = 1 << 18
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

_EXAMPLES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "draw": pa.int64(),
        "excerpt": pa.bool_(),
        "features": pa.binary(),
        "values": pa.binary(),
    }
)
_WEIGHTS_SCHEMA = pa.schema({"machine": pa.int32(), "weights": pa.binary()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "family": pa.string(), "score": pa.float64()}
)

Features = tuple[np.ndarray, np.ndarray]


class LanguageFamily(NamedTuple):
    """A language family and its one-vs-one classifiers.

    `duels` has one weight column per pair of `languages`; a positive margin predicts the first of the pair.
    """

    name: str
    languages: Sequence[str]
    duels: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    `weights` has a one-vs-rest column for each of the `families`, or no columns if there is only one family.
    """

    families: Sequence[LanguageFamily]
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, str | None, float]]:
        """Yield each text's language, family and score (the product of the family and language confidences)."""
        for text, (features, values) in zip(texts, _extract_features(texts)):
            if not self.families or not any(map(str.isalpha, text)):
                yield UNDETERMINED, None, 0.0
                continue
            family, score = self.families[0], 1.0
            if len(self.families) > 1:
                margins = values @ self.weights.take(features, axis=0)
                second_best, best = margins.argsort()[-2:]
                family = self.families[best]
                score = _margin_to_confidence(
                    (margins[best] - margins[second_best]) / 2
                )
            language_idx = 0
            if len(family.languages) > 1:
                language_idx, margin = _vote_one_vs_one(
                    values @ family.duels.take(features, axis=0), len(family.languages)
                )
                score *= _margin_to_confidence(margin)
            yield family.languages[language_idx], family.name, score

    def prediction(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a struct column of `lang_pred`, `family` and `score` predicted from `text_col`."""
        ship_package(spark)
        set_default_arrow_batch_size(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = split_batches([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            return pa.array(
                [
                    pred
                    for chunk in chunks
                    for pred in broadcast_model.value.predict(
                        decode_texts(chunk["text"])
                    )
                ],
                _PREDICTION_TYPE,
            )

        return predict_language(text_bytes(text_col))


def fit_identifier(
    labelled_df: DataFrame,
    sample_rows: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageIdentifier:
    """Train a language identifier on the `text` and `lang` columns, using one task per classifier.

    Samples at most `sample_rows` distinct texts by hash, with an equal quota per language. A short excerpt of each
    is added to improve accuracy on short texts. Rows with no letters or with a null or `und` language are ignored.
    If no rows remain, the identifier always predicts `und`.
    """
    train_df = labelled_df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    train_df = train_df.where(has_letter() & (F.col("lang") != UNDETERMINED))
    counts = dict(
        train_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_CLASSIFIERS + 1)
    )
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(counts):
        languages_by_family.setdefault(
            family_by_language.get(language, "other"), []
        ).append(language)

    ovr_splits = (
        [
            (langs, sorted(counts.keys() - langs))
            for langs in languages_by_family.values()
        ]
        if len(languages_by_family) > 1
        else []
    )
    ovo_splits = [
        ([first], [second])
        for langs in languages_by_family.values()
        for first, second in combinations(langs, 2)
    ]
    class_splits = ovr_splits + ovo_splits
    if len(class_splits) > MAX_CLASSIFIERS or len(counts) > sample_rows:
        raise ValueError(
            f"{len(counts)} languages need more families or a larger sample"
        )
    weights = (
        _fit_classifiers(
            _sample_per_language(train_df, counts, sample_rows), class_splits, cost
        )
        if class_splits
        else np.zeros((_N_FEATURES, 0))
    )

    bounds = np.cumsum(
        [
            len(ovr_splits),
            *(
                len(langs) * (len(langs) - 1) // 2
                for langs in languages_by_family.values()
            ),
        ]
    )
    ovr_weights, *ovo_weights = (
        part.copy() for part in np.split(weights, bounds[:-1], axis=1)
    )
    return LanguageIdentifier(
        [
            LanguageFamily(*family, pair_weights)
            for family, pair_weights in zip(languages_by_family.items(), ovo_weights)
        ],
        ovr_weights,
    )


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `family` and a `score` from 0 to 1 for each row, predicted from `text` alone.

    Null texts and texts with no letters get `und`, a null family and a score of 0. Tied votes are broken by total
    margin. Texts are never truncated. Duplicate rows and rows with a null id each produce an output row. Empty input
    returns an empty result.
    """
    texts_df = repartition_small_input(docs_df.select("doc_id", "text"))
    return texts_df.select(
        "doc_id", identifier.prediction(docs_df.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs_df: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.35,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows whose predicted language scores at least `min_score` and is in `languages`, if given.

    A text that is ambiguous at both stages scores about 0.25, and a mix of two known languages about 0.5. Texts with
    no letters are always dropped. An identifier fitted on no data cannot classify the remaining rows, so it keeps them.
    """
    if not identifier.families:
        return docs_df.where(has_letter())
    prediction = identifier.prediction(docs_df.sparkSession)
    is_allowed = (
        prediction["lang_pred"] != UNDETERMINED
        if languages is None
        else prediction["lang_pred"].isin(*languages)
    )
    return docs_df.where(is_allowed & (prediction["score"] >= min_score))


def has_letter(text_col: str = "text") -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _sample_per_language(
    df: DataFrame, counts: Mapping[str, int], sample_rows: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language. Only about twice the sample size is shuffled."""
    rows_per_language = sample_rows // len(counts)
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([(2 * rows_per_language + 20) / n for n in counts.values()]),
    )
    candidates_df = df.where(
        F.col("draw") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    ).dropDuplicates(["lang", "draw"])
    return top_per_group(
        candidates_df, ["lang"], ["draw"], rows_per_language, "rank"
    ).select("lang", "draw", text_bytes())


def _fit_classifiers(
    sample_df: DataFrame,
    class_splits: Sequence[tuple[list[str], list[str]]],
    cost: float,
) -> np.ndarray:
    """Train a binary classifier per (positive, negative) language split and return one weight column for each."""
    set_default_arrow_batch_size(sample_df.sparkSession)
    targets_by_language: dict[str, list[dict]] = {}
    for classifier_id, class_split in enumerate(class_splits):
        for languages, sign in zip(class_split, (1, -1)):
            for language in languages:
                targets_by_language.setdefault(language, []).append(
                    {"machine": classifier_id, "sign": sign}
                )
    targets_map = F.from_json(
        F.lit(json.dumps(targets_by_language)),
        "map<string, array<struct<machine: int, sign: int>>>",
    )
    examples_df = map_batches(sample_df, _make_examples, _EXAMPLES_SCHEMA).select(
        "*", F.inline(targets_map[F.col("lang")])
    )
    partitioned_df = examples_df.repartitionById(len(class_splits), "machine")
    weights = np.zeros((_N_FEATURES, len(class_splits)), np.float32)
    for classifier_id, weight_bytes in map_groups(
        partitioned_df, ["machine"], partial(_fit_svm, cost=cost), _WEIGHTS_SCHEMA
    ).collect():
        weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _extract_features(texts: Sequence[str]) -> Iterator[Features]:
    """Yield a sparse unit vector per text: n-gram hash buckets and the square roots of their relative frequencies."""
    normalized = NormalizedTexts(texts)
    codes = np.insert(
        np.where(normalized.codes == END_OF_TEXT, np.uint32(SPACE), normalized.codes),
        0,
        SPACE,
    )
    buckets = []
    hashes = np.ones(len(codes) + 1, np.uint32)
    for offset in range(_LONGEST_GRAM):
        hashes = extend_hashes(hashes[:-1], codes[offset:])
        buckets.append((hashes >> 32 - _FEATURE_BITS).astype(np.uint16))
    for start, end in zip(normalized.starts.tolist(), normalized.ends.tolist()):
        ngrams = np.concatenate(
            [
                ids[start : max(start, end + 2 - offset)]
                for offset, ids in enumerate(buckets)
            ]
        )
        counts = np.bincount(ngrams)
        features = np.flatnonzero(counts != 0)
        yield features, np.sqrt(counts[features].astype(np.float32) / len(ngrams))


def _make_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        texts = decode_texts(chunk["text"])
        excerpts = [
            text[max(0, len(text) - _EXCERPT_CHARS) // 2 :][:_EXCERPT_CHARS]
            for text in texts
        ]
        keys = list(zip(chunk["lang"].to_pylist(), chunk["draw"].to_pylist()))
        examples = (
            (
                *key,
                variant is excerpts,
                features.astype(np.uint16).tobytes(),
                values.tobytes(),
            )
            for variant in (texts, excerpts)
            for key, (features, values) in zip(keys, _extract_features(variant))
        )
        yield from to_arrow_table(examples, _EXAMPLES_SCHEMA).to_batches()


def _fit_svm(problem: pa.Table, cost: float) -> pa.Table:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., ICML 2008), with balanced class weights."""
    order = pc.sort_indices(
        problem, [(name, "ascending") for name in ("draw", "lang", "excerpt")]
    ).to_pylist()
    features, values = (
        [np.frombuffer(column[i].as_buffer(), dtype) for i in order]
        for column, dtype in (
            (problem["features"], np.uint16),
            (problem["values"], np.float32),
        )
    )
    signs = problem["sign"].take(order).to_pylist()
    upper_bounds = {
        sign: cost * len(signs) / (2 * signs.count(sign)) for sign in set(signs)
    }
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(signs)).tolist():
            margin = signs[i] * float(weights.take(features[i]) @ values[i])
            delta = (
                min(max(duals[i] + 1 - margin, 0.0), upper_bounds[signs[i]]) - duals[i]
            )
            if delta:
                weights[features[i]] += delta * signs[i] * values[i]
                duals[i] += delta
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return to_arrow_table(
        [(problem["machine"][0].as_py(), weights.tobytes())], _WEIGHTS_SCHEMA
    )


def _vote_one_vs_one(margins: np.ndarray, n_languages: int) -> tuple[int, float]:
    """Return the index of the language with the most votes, and its minimum margin."""
    language_margins: list[list[float]] = [[] for _ in range(n_languages)]
    for (first, second), margin in zip(
        combinations(range(n_languages), 2), margins.tolist()
    ):
        language_margins[first].append(margin)
        language_margins[second].append(-margin)
    best = max(
        range(n_languages),
        key=lambda i: (
            sum(margin > 0 for margin in language_margins[i]),
            sum(language_margins[i]),
        ),
    )
    return best, min(language_margins[best])


def _margin_to_confidence(margin: float) -> float:
    """Convert an SVM margin to a confidence: 0.5 at the decision boundary and 0.98 at a margin of 1."""
    return float(0.5 + 0.5 * np.tanh(2 * margin))
