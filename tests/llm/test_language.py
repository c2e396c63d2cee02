import random
import tracemalloc
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    collected,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def generate_language_text(language_id, seed, n_words):
    """Generate text in a synthetic language whose syllables are determined by `language_id`."""
    rng = random.Random(language_id)
    syllables = ["".join(rng.choices(ascii_lowercase + "äéñ", k=2)) for _ in range(25)]
    return generate_text(seed, n_words, syllables)


def generate_corpus(n_languages, doc_ids, n_words):
    return [
        (n, generate_language_text(n % n_languages, n, n_words), f"l{n % n_languages}")
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, "none"), (1, "123", "digits"), (2, "unlabelled", None)]
    rows = [
        *generate_corpus(4, range(200), 80),
        *generate_corpus(4, range(9), 80),
        *edge_cases,
    ]
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows))
    )


@pytest.mark.parametrize("n_languages", [2, 4, 11])
def test_identifies_language_of_unseen_short_texts(spark, n_languages):
    fitted_model = fit_language_model(
        create_documents_df(spark, generate_corpus(n_languages, range(440), 60))
    )
    held_out_df = create_documents_df(
        spark, generate_corpus(n_languages, range(1000, 1300), 6)
    )
    rows = collected(identify_languages(held_out_df, fitted_model))
    assert (
        np.mean(
            [row["language"] == row["lang"] and not row["ambiguous"] for row in rows]
        )
        > 0.98
    )


def test_fit_peak_memory_is_bounded_by_training_sample_size(
    spark, model, collected_bytes
):
    docs = create_documents_df(spark, generate_corpus(2, range(1000), 800))
    tracemalloc.start()
    try:
        fit_language_model(docs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * sum(collected_bytes)


def test_small_training_sample_includes_rare_language(spark):
    rows = [
        (n, generate_language_text(int(n < 12), n, 50), "rare" if n < 12 else "main")
        for n in range(2000)
    ]
    fitted_model = fit_language_model(create_documents_df(spark, rows), max_examples=30)
    refitted_model = fit_language_model(
        create_documents_df(spark, rows[::-1], 5), max_examples=30
    )
    assert np.array_equal(fitted_model.weights, refitted_model.weights)
    assert (
        fitted_model.identify(pa.array([generate_language_text(1, "new", 20)]), 0.1)[0][
            0
        ].as_py()
        == "rare"
    )


@pytest.mark.parametrize(("n_languages", "distance"), [(4, 4), (6, 16), (30, 15)])
def test_corrects_bit_errors_below_half_the_hamming_distance(n_languages, distance):
    codewords = generate_codewords(n_languages, np.random.default_rng(0))
    assert min(np.sum(a != b) for a, b in combinations(codewords, 2)) >= distance
    margins = 3.0 * codewords
    margins[:, : (distance - 1) // 2] *= -1
    decoder = LanguageModel(
        (), codewords, np.full(codewords.shape, 1 / codewords.shape[1]), None
    )
    assert list(decoder.decode(margins).argmax(axis=1)) == list(range(n_languages))


def test_unknown_script_is_ambiguous(model):
    (prediction,) = model.identify(
        pa.array(["καλημέρα σε όλους τους φίλους μας"]), 0.1
    ).to_pylist()
    assert prediction["ambiguous"] and prediction["language"] in model.languages


def test_classifies_edge_case_rows_independently_on_full_text(spark, model):
    assert model.languages == ("l0", "l1", "l2", "l3")
    short_text = generate_language_text(1, 0, 2)
    long_text = (
        f"{generate_language_text(2, 0, 900)} {generate_language_text(3, 0, 200_000)}"
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 ?! × 😀"),
        (4, short_text),
        (4, short_text),
        (5, long_text),
        (None, short_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_cases, 1), "language", "ambiguous"
    )
    rows = collected(identify_languages(docs, model))
    assert [row["language"] for row in rows] == [
        "und",
        "und",
        "und",
        "l1",
        "l1",
        "l3",
        "l1",
    ]
    assert [(row["language_score"], row["ambiguous"]) for row in rows[:3]] == [
        (0, True)
    ] * 3
    assert (
        rows[3]["language_score"]
        == rows[4]["language_score"]
        == rows[6]["language_score"]
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "x")], ("x", 1))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    fitted_model = fit_language_model(create_documents_df(spark, rows))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "text")]), fitted_model
    )
    assert predictions_df.select("language", "language_score").first() == expected
