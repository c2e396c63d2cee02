import pytest
from pyspark.sql.functions import col

from barcast.llm import fingerprints as fp
from tests.llm.corpus import (
    collected,
    create_documents_df,
    replace_words,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def shingles(text):
    words = text.lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def estimate_similarity(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(fp.build_sketch(col(name), k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    metrics = (
        fp.estimate_jaccard(a, b, k),
        fp.estimate_containment(a, b, k),
        fp.estimate_distinct_count(b, k),
    )
    return sketches_df.select(*metrics).collect()


def compute_exact_similarity(left, right):
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(b)


def test_estimates_are_exact_for_small_sets(spark):
    text = generate_text(0, 50)
    pairs = [
        (text, replace_words(text, 9)),
        (text, text.upper().replace(" ", "\n ")),
        ("a b", "a c"),
    ]
    for actual, pair in zip(estimate_similarity(spark, pairs, 128), pairs, strict=True):
        assert tuple(actual) == pytest.approx(compute_exact_similarity(*pair))


def test_estimates_are_within_standard_error_for_large_sets(spark):
    prefix = generate_text(1, 6000)
    pairs = [
        (f"{prefix} {generate_text(2, n)}", f"{prefix} {generate_text(3, 9000)}")
        for n in (0, 3000, 20_000)
    ]
    for actual, pair in zip(
        estimate_similarity(spark, pairs, 1024), pairs, strict=True
    ):
        jaccard, containment, distinct_count = compute_exact_similarity(*pair)
        assert actual[:2] == pytest.approx((jaccard, containment), abs=0.06)
        assert actual[2] == pytest.approx(distinct_count, rel=0.1)


def test_similarity_handles_empty_and_tiny_sets(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", None),
        ("word", generate_text(4, 9000)),
    ]
    actual = [row[:2] for row in estimate_similarity(spark, pairs, 16)]
    assert actual == [(1, 1), (0, 1), (0, 0), (0, None)]


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = generate_text(5, 10_000).split()
    chunks = [
        (1, " ".join(words[start : start + 1004])) for start in range(0, 10_000, 1000)
    ]
    merged_df = fp.merge_sketches_by(
        fp.fingerprint(create_documents_df(spark, [*chunks, (None, None)])), ["doc_id"]
    )
    expected_df = fp.fingerprint(
        create_documents_df(spark, [(1, " ".join(words)), (None, "")])
    )
    assert collected(merged_df) == collected(expected_df.select("doc_id", "sketch"))
    assert not uses_python_udf(merged_df)


def test_sketch_depends_only_on_text_for_edge_case_rows(spark):
    long_text = generate_text(6, 150_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, "echo " * 50_000),
        (None, long_text),
    ]
    rows = collected(
        fp.fingerprint(
            with_conflicting_columns(create_documents_df(spark, edge_cases), "sketch")
        )
    )
    assert [len(row["sketch"]) for row in rows] == [0, 0, 128, 128, 1, 128]
    assert (
        rows[2]["sketch"]
        == rows[3]["sketch"]
        == rows[5]["sketch"]
        == sorted(rows[2]["sketch"])
    )
    assert fp.fingerprint(create_documents_df(spark, [])).collect() == []
