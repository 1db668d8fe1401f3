import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lentigo.llm import language_id
from lentigo.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from lentigo.operators.frames import create_local_df
from tests.llm.corpora import documents, add_conflicting_columns
from tests.support import get_physical_plan

# Synthetic languages. The first two have the same letter frequencies and differ only in letter order.
SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ne"],
    "bb": ["at", "ok", "im", "en"],
    "cc": ["да", "не", "мы", "ты"],
}


def random_sentence(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    class_sizes = {"aa": 400, "bb": 60, "cc": 20}
    rows = [
        (random_sentence(rng, lang, rng.randint(3, 30)), lang)
        for lang, n in class_sizes.items()
        for _ in range(n)
    ]
    rows += [rows[0]] * 200 + [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        ("tako mine", None),
    ]
    return add_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TrainingConfig(texts_per_language=100))


def test_identifies_unseen_texts(spark, model):
    rng = random.Random(9)
    expected = dict(enumerate([*SYLLABLES] * 30))
    docs_df = documents(
        spark,
        [(i, random_sentence(rng, lang, 8).upper()) for i, lang in expected.items()],
    )
    predictions = identify_languages(docs_df, model).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == expected
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rng = random.Random(10)
    long_text = f"{random_sentence(rng, 'cc', 3)} {random_sentence(rng, 'bb', 300_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (4, long_text),
        (None, "да мы"),
        (None, "да мы"),
    ]
    docs_df = documents(spark, rows)
    predictions = {
        (row.doc_id, row.lang_pred, row.score > 0)
        for row in identify_languages(docs_df, model).collect()
    }
    assert predictions == {
        (1, "und", False),
        (2, "und", False),
        (3, "und", False),
        (4, "bb", True),
        (None, "cc", True),
    }
    filtered_df = filter_by_language_score(docs_df, model)
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == [
        "4",
        "None",
        "None",
    ]
    assert (
        get_physical_plan(filtered_df).split("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


def test_fit_ignores_partitioning_and_invalid_rows(labelled, model):
    refitted = fit_language_model(
        labelled.repartition(5), TrainingConfig(texts_per_language=100)
    )
    assert refitted.languages == ("aa", "bb", "cc")
    assert np.array_equal(refitted.weights, model.weights)
    assert refitted.temperature == model.temperature != 1


def count_hashed_ngrams(text: str) -> Counter:
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        hash_state = 1
        for character in padded[start : start + 4]:
            hash_state = (
                ((hash_state ^ hash_state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
            counts[hash_state >> 14] += 1
    return counts


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_idf_weights_and_temperature_match_dense_reference_fit(spark):
    rng = random.Random(11)
    rows = [
        (random_sentence(rng, language, 6), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    # One batch covers all 24 texts that are not held out, so the example order does not affect the result.
    config = TrainingConfig(epochs=4, batch_size=24, l1=0.02, l2=0.5)
    labelled_df = create_local_df(spark, rows, "text string, label string")
    fitted = fit_language_model(labelled_df, config, label_col="label")
    sample = language_id._sample_per_language(labelled_df, config)[1].collect()

    ngram_counts = [count_hashed_ngrams(row.text) for row in sample]
    features = sorted(set().union(*ngram_counts))
    counts = np.array(
        [[doc_counts[feature] for feature in features] for doc_counts in ngram_counts]
    )
    x = (
        (1 + np.log(np.maximum(counts, 1)))
        * (counts > 0)
        * (1 + np.log(31 / (1 + (counts > 0).sum(axis=0))))
    )
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    y = np.eye(3)[[row.language for row in sample]]
    is_train = np.array([row.rank % 5 > 0 for row in sample])
    weights, ftrl_z, grad_sq_sum = np.zeros((3, 3, len(features)))
    for _ in range(config.epochs):
        gradient = (softmax(x @ weights.T) - y)[is_train].T @ x[is_train]
        ftrl_z = (
            ftrl_z
            + gradient
            - (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
            / config.alpha
            * weights
        )
        grad_sq_sum = grad_sq_sum + gradient**2
        denominator = (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        weights = (ftrl_z.clip(-config.l1, config.l1) - ftrl_z) / denominator
    np.testing.assert_allclose(fitted.weights[:, features], weights, atol=1e-5)

    logits = x @ weights.T
    smoothed_labels = y[~is_train] * 7 / 8 + 1 / 24
    best_temperature = min(
        np.geomspace(0.1, 10, 2000),
        key=lambda t: -(smoothed_labels * np.log(softmax(logits[~is_train] / t))).sum(),
    )
    assert fitted.temperature == pytest.approx(best_temperature, rel=0.02) != 1
    scores = dict(
        identify_languages(labelled_df, fitted).select("text", "score").collect()
    )
    assert [scores[row.text] for row in sample] == pytest.approx(
        softmax(logits / fitted.temperature).max(axis=1), 1e-4
    )


def test_breaks_ties_by_language_sort_order(spark, model):
    tied_model = replace(
        model, weights=np.ones_like(model.weights) * np.float32([[-9], [1], [1]])
    )
    prediction = identify_languages(
        documents(spark, [(1, "да мы")]), tied_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("bb", pytest.approx(0.5))


def test_l1_penalty_makes_the_model_sparse(labelled, model):
    sparse_model = fit_language_model(
        labelled, TrainingConfig(texts_per_language=100, l1=1.0)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_empty_training_set_predicts_undetermined(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ] == [1]


def test_fits_on_single_labelled_text(spark):
    model = fit_language_model(
        create_local_df(spark, [("x", "solo")], "text string, lang string")
    )
    assert identify_languages(documents(spark, [(1, "y")]), model).select(
        "lang_pred", "score"
    ).first() == ("solo", 1)


def test_empty_table(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
