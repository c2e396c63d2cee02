import random
from collections import defaultdict

import numpy as np
import pytest

from barcast.llm import cube, mixing
from barcast.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import collected, create_documents_df, with_conflicting_columns


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def generate_source_rows(counts):
    rng = random.Random(0)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("sizes", [np.arange(40) ** 2, np.full(40, 7), np.zeros(40)])
def test_flight_phase_preserves_balancing_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(40)
    balancing_vars = np.column_stack([sizes, np.ones(40)])
    samples = np.array(
        [
            cube.run_flight_phase(inclusion_probs, balancing_vars, rng)
            for _ in range(1500)
        ]
    )
    assert np.allclose(samples @ balancing_vars, inclusion_probs @ balancing_vars)
    assert (
        max(len(cube.find_undecided_units(sample)) for sample in samples)
        <= cube.LANDING_UNITS
    )
    assert np.allclose(samples.mean(axis=0), inclusion_probs, atol=0.05)
    assert set(cube.run_landing_phase(samples[0], balancing_vars, rng)) == {0, 1}


@pytest.mark.parametrize("block_rows", [4096, 64])
def test_each_source_meets_word_and_document_targets(spark, block_rows):
    rows = generate_source_rows({"B": 30, "a": 2500, "z": 400, "é": 500, None: 450})
    mixed_rows = collected(
        mix_sources(create_documents_df(spark, rows), (5, 2, 1), block_rows=block_rows)
    )
    groups = group_by_source(mixed_rows)
    sizes = {
        source: sum(len(row["text"].split()) for row in source_rows)
        for source, source_rows in groups.items()
    }
    remaining = sum(sizes.values()) - 3 * sizes["B"]
    targets = {
        "B": 3 * sizes["B"],
        "a": remaining / 5,
        "z": remaining / 10,
        "é": remaining / 2,
        None: remaining / 5,
    }
    assert targets["é"] > 3 * sizes["é"]
    remaining -= 3 * sizes["é"]
    targets |= {
        "é": 3 * sizes["é"],
        "a": 0.4 * remaining,
        "z": 0.2 * remaining,
        None: 0.4 * remaining,
    }

    for source, source_rows in groups.items():
        sampling_rate = targets[source] / sizes[source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert {row["copies"] for row in source_rows} <= {
            int(sampling_rate),
            min(int(sampling_rate) + 1, 3),
        }
        assert sum(r["size"] * r["copies"] for r in source_rows) == pytest.approx(
            targets[source], abs=40
        )
        assert sum(row["copies"] for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=3
        )

    reordered_df = create_documents_df(spark, rows[::-1], 5)
    assert (
        collected(mix_sources(reordered_df, (5, 2, 1), block_rows=block_rows))
        == mixed_rows
    )


def test_duplicate_rows_are_weighted_by_occurrence_count(spark):
    rows = [
        row
        for row in generate_source_rows({"a": 600, "b": 600})
        for _ in range(1 + row[0] % 7)
    ]
    # Rows occur four times on average, so allow four times the landing-phase rounding error.
    for source_rows in group_by_source(
        collected(mix_sources(create_documents_df(spark, rows), (3, 1)))
    ).values():
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert sampled_size == pytest.approx(source_rows[0]["target"], abs=4 * 40)


def test_flight_phase_splits_large_source_into_bounded_blocks(spark, monkeypatch):
    original_fly_block = mixing._fly_block

    def fly_block_with_size_check(units):
        assert len(units) < 128
        return original_fly_block(units)

    monkeypatch.setattr(mixing, "_fly_block", fly_block_with_size_check)
    docs = create_documents_df(spark, generate_source_rows({"hot": 1500, "other": 500}))
    assert mix_sources(docs, [1], block_rows=64).count() == 2000


def test_weight_mapping_excludes_unlisted_sources_and_upsamples_rows(spark):
    rows = [(n, "a b", None, source) for n, source in enumerate(["x", "y", None] * 20)]
    mixed_df = mix_sources(
        create_documents_df(spark, rows), {"x": 3, None: 1}, share=0.8
    )
    assert dict(explode_copies(mixed_df).groupBy("source").count().collect()) == {
        "x": 36,
        None: 12,
    }
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(create_documents_df(spark, rows), [1, -1])


def test_counts_all_edge_case_rows_and_caps_copies(spark):
    edge_cases = [
        (1, None, None, "blank"),
        (2, " \n", None, "blank"),
        *[(3, "a b c", None, "s")] * 3,
    ]
    edge_cases += [
        (3, "a", None, "s"),
        (4, "w " * 300_000, None, None),
        (None, "a", None, "s"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_cases), "size", "target", "copies"
    )
    rows = collected(mix_sources(docs, [1], share=10))
    summary = {
        (row["source"], row["source_size"], row["target"], row["copies"])
        for row in rows
    }
    assert len(rows) == len(edge_cases)
    assert summary == {("blank", 0, 0, 0), ("s", 8, 24, 3), (None, 300_000, 900_000, 3)}
    assert mix_sources(create_documents_df(spark, []), [1]).collect() == []
