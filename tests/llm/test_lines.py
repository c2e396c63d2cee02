import random
import re

import pytest
from pyspark.sql.functions import upper

from barcast.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    collected,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def assert_spans_reconstruct_kept_text(row):
    content = bytearray((row["text"] or "").encode())
    offsets = [span[key] for span in row["removed"] for key in ("start", "stop")]
    assert offsets == sorted(set(offsets))
    for span in reversed(row["removed"]):
        del content[span["start"] : span["stop"]]
    assert content.decode() == row["kept_text"]


@pytest.mark.parametrize(
    ("unit", "ending"), [("line", r"\s*\n"), ("paragraph", r"\s*\n\s*\n")]
)
def test_deduplication_matches_sequential_reference(spark, unit, ending):
    rng = random.Random(0)

    def make_line():
        formatter = rng.choice(
            [str, str.upper, lambda text: f" {text.replace(' ', ',  ')}!"]
        )
        return formatter(
            generate_text(rng.randint(0, 9), rng.choice([2, 8]))
        ) + rng.choice(line_breaks)

    line_breaks = ["\n", "\r\n", "\n\n", " \n \n"]
    texts = [
        "".join(make_line() for _ in range(rng.randint(0, 6)))[:-1] for _ in range(80)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    seen = set()
    for row in collected(remove_repeated_lines(docs, unit, sentences=False)):
        expected_text = ""
        for segment in re.findall(rf"(?s).*?{ending}|.+", row["text"]):
            words = tuple(re.findall(r"\w+", segment.lower()))
            expected_text += "" if words and words in seen else segment
            seen.add(words)
        assert row["kept_text"] == expected_text
        assert_spans_reconstruct_kept_text(row)


def test_removes_duplicate_passage_within_line_at_sentence_level(spark):
    passage = (
        f"{generate_text(0, 20)}. Yes. {generate_text(1, 20)}? {generate_text(2, 20)}. "
    )
    contexts = [
        (f"{generate_text(n, 12)}. ", f"{generate_text(-n, 12)}.\nİ ß end")
        for n in range(10, 400)
    ]
    texts = [passage.join(context) for context in contexts]
    rows = collected(
        remove_repeated_lines(create_documents_df(spark, enumerate([*texts, texts[1]])))
    )
    expected = [
        texts[0],
        *("".join(context).removesuffix("İ ß end") for context in contexts[1:]),
        "",
    ]
    assert [row["kept_text"] for row in rows] == expected
    for row in rows:
        assert_spans_reconstruct_kept_text(row)


@pytest.mark.parametrize(("unit", "ending"), [("line", "\n"), ("paragraph", "\n\n")])
def test_deduplicates_short_segments_but_keeps_segments_without_words(
    spark, unit, ending
):
    # The copyright notice is synthetic test data.
    notice = "All rights reserved"
    first = generate_text(0, 9)
    second = generate_text(1, 9)
    doc_segments = [
        [first, "---", notice],
        [notice.upper(), "---", second],
        ["x"] * 181,
        [notice],
    ]
    docs = create_documents_df(spark, enumerate(map(ending.join, doc_segments)))
    rows = collected(remove_repeated_lines(docs, unit))
    expected = [ending.join(doc_segments[0]), f"---{ending}{second}", f"x{ending}", ""]
    assert [row["kept_text"] for row in rows] == expected


def test_removes_duplicate_short_lines_but_keeps_short_sentences_in_unique_lines(spark):
    passage = "".join(f"{generate_text(n, 2)}\n" for n in range(25))
    contexts = [
        (f"Yes. {generate_text(n, 12)}. No.\n", generate_text(-n, 12))
        for n in (100, 101)
    ]
    texts = [passage.join(context) for context in contexts]
    rows = collected(
        remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
    )
    assert [row["kept_text"] for row in rows] == [texts[0], "".join(contexts[1])]
    assert len(rows[1]["removed"]) == 1
    assert_spans_reconstruct_kept_text(rows[1])


def test_keeps_line_in_top_ranked_document_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (n, generate_text(0, 9), None, source)
        for n, source in enumerate([None, "b", "a", "a"])
    ]
    for rank in ("source", upper("source")):
        actual = collected(
            remove_repeated_lines(create_documents_df(spark, rows), rank=rank)
        )
        assert [row["doc_id"] for row in actual if row["kept_text"]] == [2]


def test_handles_edge_case_rows(spark):
    line = generate_text(0, 9)
    long_line = generate_text(1, 150_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, line),
        (4, line),
        (5, f"{long_line}\n{long_line}\n{line}"),
    ]
    edge_cases += [(6, f"{generate_text(2, 9)}\n" * 20_000), (None, line)]
    rows = collected(
        remove_repeated_lines(
            with_conflicting_columns(create_documents_df(spark, edge_cases), "removed")
        )
    )
    expected = [
        "",
        "",
        "\n\n",
        line,
        line,
        f"{long_line}\n",
        f"{generate_text(2, 9)}\n",
        "",
    ]
    assert [row["kept_text"] for row in rows] == expected
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
    assert (
        remove_repeated_lines(create_documents_df(spark, [(1, None)])).first().removed
        == []
    )
