import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tillbook.llm.language_id import (
    fit_identifier,
    identify_languages,
    filter_by_language,
)

LANGUAGES = [*SYLLABLES, "pt", "xx"]


def generate_language_text(rng: random.Random, language: str, n_words: int) -> str:
    """Generate synthetic text. `pt` differs from `es` in only two syllables, and `xx` belongs to no known family."""
    if language == "pt":
        return (
            generate_text(rng, n_words, "es").replace("ción", "ção").replace("ñ", "nh")
        )
    if language == "xx":
        return generate_text(rng, n_words).translate(
            str.maketrans("theinra", "τηεινρα")
        )
    return generate_text(rng, n_words, language)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    languages = LANGUAGES * 40 + ["en"] * 400
    return create_documents_df(
        spark,
        [
            (doc_id, generate_language_text(rng, lang, 60), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_identifier(labelled, sample_rows=300)


def test_fits_one_classifier_per_family_and_per_pair_within_family(identifier):
    shapes = {
        family.name: (family.languages, family.duels.shape[1])
        for family in identifier.families
    }
    assert shapes == {
        "germanic": (["de", "en"], 1),
        "romance": (["es", "fr", "pt"], 3),
        "other": (["xx"], 0),
    }
    assert identifier.weights.shape[1] == 3


@pytest.mark.parametrize("n_words, accuracy", [(8, 0.9), (80, 0.99)])
def test_predicts_language_of_held_out_texts(identifier, n_words, accuracy):
    rng, labels = random.Random(1), LANGUAGES * 50
    predictions = list(
        identifier.predict(
            [
                generate_language_text(rng, language, n_words).upper()
                for language in labels
            ]
        )
    )
    assert (
        np.mean(
            [language == label for (language, _, _), label in zip(predictions, labels)]
        )
        >= accuracy
    )
    assert all(0 < score <= 1 for *_, score in predictions)


def test_prediction_uses_full_text_and_is_independent_of_batch(identifier):
    rng = random.Random(2)
    text = f"{generate_text(rng, 2000, 'fr')} {generate_text(rng, 30_000, 'de')}"
    (prediction,) = identifier.predict([text])
    assert (
        prediction[0] == "de"
        and list(identifier.predict(["abc.", "", text, "é"]))[2] == prediction
    )


def test_fit_is_independent_of_partitioning(labelled, identifier):
    assert np.array_equal(
        fit_identifier(labelled.repartition(7), sample_rows=300).weights,
        identifier.weights,
    )


def test_edge_case_rows_are_preserved_and_undetermined_only_without_letters(spark):
    docs = create_documents_df(spark, make_edge_case_documents())
    predictions_df = identify_languages(docs, fit_identifier(docs)).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0"
    )
    expected = [
        (doc_id, *[not any(map(str.isalpha, text or ""))] * 2)
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert_same_rows(collect_sorted_tuples(predictions_df), expected)


def test_filter_drops_unknown_languages_and_keeps_mixed_texts(spark, identifier):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 40),
        f"{generate_text(rng, 40)} {generate_text(rng, 40, 'fr')}",
    ]
    texts += ["これは作り物の文章です", "12 !", None]
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert (
        collect_sorted_tuples(filter_by_language(docs, identifier))
        == collect_sorted_tuples(docs)[:2]
    )
    assert filter_by_language(docs, identifier, languages=["de"]).isEmpty()


def test_single_language_needs_no_classifier(spark):
    assert list(
        fit_identifier(create_documents_df(spark, [(1, "a b", "en")])).predict(["c"])
    ) == [("en", "germanic", 1.0)]


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_unlabelled_corpus_is_undetermined_and_not_filtered(spark, rows):
    docs = create_documents_df(spark, rows)
    untrained_identifier = fit_identifier(docs)
    assert collect_sorted_tuples(identify_languages(docs, untrained_identifier)) == [
        (1, "und", None, 0.0)
    ] * len(rows)
    assert filter_by_language(docs, untrained_identifier).count() == len(rows)
