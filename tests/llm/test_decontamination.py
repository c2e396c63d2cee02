import re

import pytest

from barcast.llm.decontamination import find_contamination
from tests.llm.corpus import (
    collected,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def matches(row):
    return [(match["item_id"], match["containment"]) for match in row["matches"]]


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 2**20), (0.5, 2**20), (0.8, 9000)]
)
def test_contamination_matches_brute_force_comparison(spark, threshold, block_bytes):
    items = [
        generate_text(f"item {n}", n)
        for n in (5, 6, 8, 13, 20, 21, 36, 37, 60, 150, 2000)
    ]
    texts = [generate_text(n, 30 * n) for n in range(20)]
    for n, item in enumerate(items):
        words = item.split()
        reformatted = "!!\n".join(words).upper()
        truncated = " ".join(words[: len(words) * 2 // 3])
        for leaked_text in (
            item,
            reformatted,
            replace_words(item, len(words) // 2),
            truncated,
        ):
            texts.append(
                f"{generate_text(n, 500 * n)} {leaked_text} {generate_text(-n, len(texts))}"
            )
    texts += [items[3], f"{items[4]}. “{items[5]}”"]
    docs = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(spark, enumerate(items))

    item_sets = list(map(shingles, items))
    for row in collected(
        find_contamination(docs, benchmark_df, threshold, block_bytes=block_bytes)
    ):
        doc_shingles = shingles(row["text"])
        containments = [
            (n, len(doc_shingles & item_set) / len(item_set))
            for n, item_set in enumerate(item_sets)
        ]
        assert matches(row) == [
            (n, containment)
            for n, containment in containments
            if containment >= threshold
        ]
        assert row["contaminated"] == bool(row["matches"])


@pytest.mark.parametrize("block_bytes", [2**20, 800])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    item = generate_text(0, 15)
    null_id_item = generate_text(1, 30)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    edge_cases = [(1, None), (2, ""), (3, "too short"), (4, item), (4, item)]
    edge_cases += [(5, f"{generate_text(2, 150_000)} {item}"), (None, null_id_item)]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_cases), "matches", "contaminated"
    )
    rows = collected(
        find_contamination(
            docs, create_benchmark_df(spark, items), block_bytes=block_bytes
        )
    )
    assert list(map(matches, rows)) == [
        [],
        [],
        [(4, 1)],
        [(1, 1)],
        [(1, 1)],
        [(1, 1)],
        [(None, 1)],
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 800])
def test_short_items_require_exact_match_after_normalization(spark, block_bytes):
    items = [generate_text(f"item {n}", n) for n in (1, 2, 3, 4)]
    cases = [("", []), ("?!", [])]
    for n, item in enumerate(items):
        words = item.split()
        cases += [(item, [(n, 1)]), (",\n".join(words).upper() + "?", [(n, 1)])]
        non_matches = (
            " ".join(words[1:]),
            f"{item} more",
            f"{generate_text(n, 30)} {item} {generate_text(-n, 30)}",
        )
        cases += [(text, []) for text in non_matches]
    texts, expected = zip(*cases)
    docs = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(spark, enumerate([*items, "?!"]))
    rows = collected(find_contamination(docs, benchmark_df, block_bytes=block_bytes))
    assert tuple(map(matches, rows)) == expected


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, generate_text(0, 9))]),
        create_benchmark_df(spark, []),
    )
    assert not result_df.first().contaminated
    benchmark_df = create_benchmark_df(spark, [(1, generate_text(0, 9))])
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
