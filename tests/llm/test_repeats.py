import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm.repeats import _find_pieces, remove_repeats
from barcast.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    collected,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def assert_equals_brute_force(rows, length):
    contents = [(row["text"] or "").encode() for row in rows]
    windows = [
        [c[offset : offset + length] for offset in range(len(c) - length + 1)]
        for c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, content, doc_windows in zip(rows, contents, windows, strict=True):
        repeat_mask = bytearray(len(content))
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        assert [(span["start"], span["stop"]) for span in row["removed"]] == spans
        assert row["kept"] == bytes(
            b
            for b, is_repeat in zip(content, repeat_mask, strict=True)
            if not is_repeat
        )


def generate_random_suffixes(seed):
    rng = np.random.default_rng(seed)
    data = rng.integers(0, 2, 900).astype(np.uint8)
    return (
        data,
        rng.integers(0, 860, 500),
        rng.integers(0, 40, 500),
        np.array([0, 1, 4, 77, 500]),
    )


@pytest.mark.parametrize("bases", [(0x9E3779B97F4A7C15,), (1, 0x9E3779B97F4A7C15)])
def test_sorts_suffixes_within_groups_despite_hash_collisions(bases):
    data, starts, sizes, groups = generate_random_suffixes(0)
    order, lcp = sort_suffixes(data, starts, sizes, groups, bases)
    suffixes = [
        data[start : start + size].tobytes() for start, size in zip(starts, sizes)
    ]
    group_ids = np.searchsorted(groups, np.arange(500), "right")
    assert list(order) == sorted(range(500), key=lambda i: (group_ids[i], suffixes[i]))
    assert list(np.flatnonzero(lcp < 0)) == list(groups[:-1])
    for rank in np.flatnonzero(lcp >= 0):
        previous = suffixes[order[rank - 1]]
        current = suffixes[order[rank]]
        n = lcp[rank]
        assert previous[:n] == current[:n] and (
            n == len(previous) or previous[n] != current[n]
        )


def test_detects_hash_collisions_from_weak_base():
    with pytest.raises(ArithmeticError):
        sort_suffixes(*generate_random_suffixes(1), bases=[1])


@pytest.mark.parametrize("group_rows", [256, 2])
def test_duplicates_edits_and_shared_passages_match_brute_force(spark, group_rows):
    base = generate_text(0, 150)
    passage = generate_text(1, 60)
    line = generate_text(2, 25)
    texts = [
        base,
        base,
        *(replace_words(base, position, 3 * position) for position in range(0, 48, 4)),
    ]
    texts += [
        f"{generate_text(n, n)}{passage}{generate_text(-n, 20)}" for n in range(10, 30)
    ]
    texts += [
        f"{generate_text(n % 4, 3)} {line} {generate_text(n % 5, 3)} {generate_text(n, 9)}"
        for n in range(30, 55)
    ]
    texts += [
        generate_text(3, 50) + generate_text(4, 9) + generate_text(3, 50),
        "x" * 200,
        "x" * 199,
        "y" * 201,
    ]
    rows = collected(
        remove_repeats(create_documents_df(spark, enumerate(texts)), 200, group_rows)
    )
    assert_equals_brute_force(rows, 200)


@pytest.mark.parametrize("length", [1, 13, 40])
def test_binary_alphabet_and_periodic_texts_match_brute_force(spark, length):
    rng = random.Random(length)

    def generate_segment():
        return "".join(rng.choices("ab", k=rng.randint(1, 14))) * rng.choice(
            [1, 1, 2, 5, 30]
        )

    texts = [
        "".join(generate_segment() for _ in range(rng.randint(0, 9))) for _ in range(60)
    ] + ["é", "z"]
    rows = collected(
        remove_repeats(
            create_documents_df(spark, enumerate(texts)), length, group_rows=5
        )
    )
    assert_equals_brute_force(rows, length)


def test_remove_repeats_handles_edge_case_rows(spark):
    first = generate_text(5, 40)
    second = generate_text(6, 40)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, first),
        (3, first),
        (3, generate_text(7, 40)),
        (None, second),
    ]
    edge_cases += [(None, None), (4, generate_text(8, 30_000) + second + "-" * 70_000)]
    edge_cases += [
        (5, generate_text(9, 40)[:150]),
        (6, generate_text(9, 40)[150:]),
        (7, generate_text(9, 40)),
    ]
    rows = collected(
        remove_repeats(
            with_conflicting_columns(
                create_documents_df(spark, edge_cases, 1), "kept", "removed"
            )
        )
    )
    assert len(rows) == len(edge_cases)
    assert_equals_brute_force(rows, 200)
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_long_single_character_run_produces_few_pieces():
    assert len(_find_pieces(pa.array(["=" * 1_000_000]), 200).flatten()) == 3
