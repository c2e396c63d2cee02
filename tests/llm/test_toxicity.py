"""The insults and obfuscated spellings in this module are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import deobfuscation
from barcast.llm.deobfuscation import deobfuscate, restore
from barcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collected,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "loser", "worthless", "moron")


def labelled(n):
    rng = random.Random(n)
    words = generate_text(n, rng.randint(20, 300)).split() + ["hello", "good"]
    words += rng.sample(INSULTS, 2) if n % 6 == 0 else []
    return n, " ".join(rng.sample(words, len(words))), int(n % 6 == 0)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(map(labelled, range(600)))
    docs = create_documents_df(
        spark, [*(row[:2] for row in rows), rows[0][:2], (600, None), (None, "a")]
    )
    edge_cases = [(0, 1), (0, 0), (1, None), (None, 1), (600, 0), (9999, 1)]
    return fit_toxicity(
        with_conflicting_columns(docs),
        create_labels_df(spark, [*(row[::2] for row in rows), *edge_cases]),
    )


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("1d10t", "idiot"),
        ("kato $TUP!D, 1o5er!!", "kato stupid, loser!!"),
        ("kato i d i o t. mika", "kato idiot. mika"),
        ("m.o.r.o.n w0rth-le55", "moron worthless"),
        ("stuuuupiiid l 0 5 3 r", "stupid loser"),
        ("Hello, good  kato\n2023 (42%)", "hello, good  kato\n2023 (42%)"),
        ("", ""),
    ],
)
def test_restore_deobfuscates_and_preserves_plain_text(model, written, plain):
    texts = pa.array(["x y", written, "z"])
    assert restore(texts, model.letter_model).to_pylist() == ["x y", plain, "z"]


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(0)
    chunks = [
        "".join(rng.choices("st1!0oo.-k", k=rng.randint(1, 7))) for _ in range(150)
    ]
    code_points = deobfuscation._to_code_points(pa.array(chunks))
    candidates, costs = deobfuscation._build_lattice(code_points)
    decoded = deobfuscation._viterbi(code_points, candidates, costs, model.letter_model)

    def compute_path_cost(positions, arcs):
        cost, state = costs[positions, arcs].sum(), 0
        for code_point in (
            *(
                code_point
                for code_point in candidates[positions, arcs]
                if code_point >= 0
            ),
            ord(" "),
        ):
            ngram = 32 * state + int(deobfuscation._build_symbol_table()[code_point])
            cost = cost + model.letter_model[ngram]
            state = ngram % 32**3 if ngram % 32 else 0
        return cost

    for positions in np.split(np.arange(len(decoded)), code_points.offsets[1:-1]):
        paths = product(
            *(np.flatnonzero(np.isfinite(costs[position])) for position in positions)
        )
        viterbi_path = (
            (candidates[positions] == decoded[positions, None])
            & np.isfinite(costs[positions])
        ).argmax(1)
        min_cost = min(compute_path_cost(positions, list(path)) for path in paths)
        assert compute_path_cost(positions, viterbi_path) == pytest.approx(
            min_cost, abs=1e-3
        )


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        lambda word: word.translate(str.maketrans("ioes", "103$")),
        " ".join,
        ".".join,
    ],
)
def test_classifies_unseen_texts_regardless_of_obfuscation(spark, model, disguise):
    def obfuscate_insults(text):
        return " ".join(
            f"kato {disguise(w)}" if w in INSULTS else w for w in text.split()
        )

    rows = list(map(labelled, range(1000, 1300)))
    docs = create_documents_df(
        spark, [(n, obfuscate_insults(text)) for n, text, _ in rows]
    )
    scored = collected(score_toxicity(docs, model))
    assert [int(row["toxicity"] >= 0.5) for row in scored] == [
        toxic for *_, toxic in rows
    ]


def test_detects_single_insult_regardless_of_text_length(model):
    texts = [
        f"{generate_text(word, n_words)} {word}"
        for word in INSULTS
        for n_words in (3, 5000)
    ]
    assert min(model.score(pa.array(texts)).to_pylist()) > 0.5


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a" * 200_000),
        (4, f"{generate_text(0, 150_000)} stupid idiot"),
    ]
    edge_cases += [(5, "stupid idiot"), (5, "stupid idiot"), (None, "😀 中文")]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_cases), "toxicity", "restored"
    )
    rows = collected(deobfuscate(score_toxicity(docs, model), model.letter_model))
    assert [round(row["toxicity"]) for row in rows] == [0, 0, 0, 1, 1, 1, 0]
    assert (
        0
        < rows[0]["toxicity"]
        == rows[1]["toxicity"]
        == min(row["toxicity"] for row in rows)
    )
    assert (rows[0]["restored"], rows[-1]["restored"]) == ("", "😀 中文")


def test_model_fitted_on_empty_data_scores_one_third(spark):
    empty_model = fit_toxicity(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert score_toxicity(create_documents_df(spark, []), empty_model).collect() == []
    score = (
        score_toxicity(create_documents_df(spark, [(1, "1diot")]), empty_model)
        .first()
        .toxicity
    )
    assert score == pytest.approx(1 / 3)
