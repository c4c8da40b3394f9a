"""Tests for language identification. The vocabularies and sentences are synthetic."""

from random import Random

import numpy as np
import pytest

from gridlake.llm.language import fit_languages, identify_languages
from gridlake.llm.queries import language_report, read_table
from tests.llm.corpus import DOCUMENT, documents
from tests.rows import frame, records, tuples

# The first three languages share most of their vocabulary.
SHARED_WORDS = "og det er en til som han ikke hun har"
WORDS = {
    "da": f"{SHARED_WORDS} hvad noget meget",
    "nb": f"{SHARED_WORDS} hva noe mye",
    "nn-NO": f"{SHARED_WORDS} kva noko mykje",
    "it": "il che di non per una sono questo",
    "el": "και το να είναι δεν που",
}


def sentences(spark, n_per_language: int, seed: int):
    rng = Random(seed)
    rows = [
        (n, " ".join(rng.choices(words.split(), k=40)), lang)
        for n in range(n_per_language)
        for lang, words in WORDS.items()
    ]
    return frame(spark, DOCUMENT, rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(sentences(spark, 200, seed=1), rows_per_language=40)


def test_fits_pairwise_classifiers_between_and_within_families(model):
    actual = {
        family: (labels, classifiers.shape[1])
        for family, (labels, classifiers) in model.contests.items()
    }
    assert actual == {
        None: (["germanic", "el", "romance"], 3),
        "germanic": (["da", "nb", "nn-NO"], 3),
        "el": (["el"], 0),
        "romance": (["it"], 0),
    }


def test_distinguishes_closely_related_languages(spark, model):
    rows = records(identify_languages(sentences(spark, 30, seed=2), model))
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in rows
    )


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_languages(
        sentences(spark, 200, seed=1).repartition(5), rows_per_language=40
    )
    assert np.array_equal(
        repartitioned_model.contests["germanic"][1], model.contests["germanic"][1]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = records(
        identify_languages(documents(spark, [None, "", "1 + ² 😀", "x", "語"]), model)
    )
    undetermined = [(row["lang_pred"], row["score"]) == ("und", 0) for row in rows]
    assert undetermined == [True, True, True, False, False]


@pytest.mark.parametrize(
    ("texts", "expected"), [(["hello"], "en"), (["123", None], "und")]
)
def test_handles_zero_or_one_training_language(spark, texts, expected):
    result_df = identify_languages(
        documents(spark, ["abc"]), fit_languages(documents(spark, texts))
    )
    assert tuples(result_df, "lang_pred") == [(expected,)]


def test_rejects_model_exceeding_classifier_limit(spark):
    with pytest.raises(ValueError, match="machines"):
        fit_languages(sentences(spark, 1, seed=1), max_machines=5)


def test_held_out_accuracy(spark, sample_dir):
    held_out_df = language_report(spark, sample_dir).filter("held_out")
    rows = records(
        held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    )
    assert (
        sum(row["lang"] == row["lang_pred"] for row in rows) >= 0.99 * len(rows) > 200
    )
