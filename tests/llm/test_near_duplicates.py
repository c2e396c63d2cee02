import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import greatest, least

from barcast.llm import odd_sketch
from barcast.llm.components import find_connected_components
from barcast.llm.frames import staging, rebatch_by_group
from barcast.llm.near_duplicates import keep_one_per_group, find_near_duplicates
from barcast.llm.odd_sketch import SimilarityCriteria
from tests.llm.corpus import (
    collected,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = text.encode().lower().split()
    count = max(len(words) - width + 1, min(len(words), 1))
    return {tuple(words[i : i + width]) for i in range(count)}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("likeness", "tile_rows"),
    [(SimilarityCriteria(3, 85), 4), (SimilarityCriteria(), 256)],
)
def test_components_match_brute_force_comparison(spark, likeness, tile_rows):
    rng = random.Random(0)
    cluster_text = generate_text(0, 200)
    chain_text = generate_text(1, 120)
    texts = [
        replace_words(cluster_text, *rng.sample(range(200), rng.randint(1, 6)))
        for _ in range(120)
    ]
    texts += [replace_words(chain_text, *range(0, 7 * n, 7)) for n in range(17)]
    texts += [generate_text(n, 60) for n in range(10, 40)] + [
        generate_text(10, 60).title().replace(" ", "\t\n")
    ]
    texts += ["one", "ONE ", "one two", "one  two", "two one", "É", "é"]
    rng.shuffle(texts)
    rows = collected(
        find_near_duplicates(
            create_documents_df(spark, enumerate(texts)), likeness, tile_rows
        )
    )

    shingle_sets = [shingles(text, likeness.shingle_words) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(left & right) >= likeness.percent * len(left | right)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    expected = [
        (len(shingle_set), component_ids[n], component_ids[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]
    assert [
        (row["n_shingles"], row["component_id"], row["kept"]) for row in rows
    ] == expected


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 2))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 85),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
    ]
    rows = collected(
        find_near_duplicates(
            create_documents_df(spark, enumerate(texts)), SimilarityCriteria(3, 85)
        )
    )
    assert [row["component_id"] for row in rows] == [0, 0, 2, 3]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(2, 100_000)
    short_text = generate_text(3, 50)
    edge_cases = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, short_text),
        (5, short_text),
        (6, short_text),
    ]
    edge_cases += [
        (7, long_text),
        (8, replace_words(long_text, 5)),
        (9, generate_text(4, 50)),
        (9, generate_text(5, 50)),
        (None, short_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_cases), "kept", "component_id"
    )
    rows = collected(find_near_duplicates(docs))
    assert [row["component_id"] for row in rows] == [1, 2, 3, 4, 5, 5, 5, 7, 7, 9, 9, 5]
    assert [row["doc_id"] for row in rows if not row["kept"]] == [6, 8, None]

    deduplicated_df = keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in collected(deduplicated_df)] == [
        1,
        2,
        3,
        4,
        5,
        7,
        9,
        9,
    ]
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_texts_with_duplicate_or_null_ids_are_treated_as_separate_documents(spark):
    a, b, c, d, e, f, g = (generate_text(n, 200) for n in range(7))
    expected = {
        (1, a): (1, True),
        (1, b): (1, True),
        (2, replace_words(a, 5)): (1, False),
        (3, replace_words(b, 5)): (1, False),
        (4, a): (1, False),
        (4, c): (4, True),
        (5, replace_words(d, 5)): (5, True),
        (None, d): (5, False),
        (None, e): (None, True),
    }
    ties = [
        (6, f),
        (6, replace_words(f, 5)),
        (None, g),
        (None, replace_words(g, 5)),
        (None, f" {g}"),
    ]
    docs = create_documents_df(spark, [*expected, *ties])
    rows = collected(find_near_duplicates(docs))
    actual = {
        (row["doc_id"], row["text"]): (row["component_id"], row["kept"]) for row in rows
    }
    assert len(rows) == len(expected) + len(ties)
    assert {key: actual[key] for key in expected} == expected
    assert [actual[key][0] for key in ties] == [6, 6, None, None, None]
    assert [key[0] for key in ties if actual[key][1]] == [6, None]

    deduplicated_keys = [
        (row["doc_id"], row["text"]) for row in collected(keep_one_per_group(docs))
    ]
    assert sorted(deduplicated_keys, key=str) == sorted(
        (key for key in actual if actual[key][1]), key=str
    )


def test_odd_sketches_accurately_estimate_high_jaccard_similarity(spark):
    texts = [
        replace_words(generate_text(6, 1000), *range(0, 20 * n, 20))
        for n in (0, 0, 3, 10, 25)
    ]
    base_sketch, *variant_sketches = (
        SimilarityCriteria(3, 85).sketch(pa.array(texts)).field("odd").to_pylist()
    )
    pairs_df = spark.createDataFrame(
        [(base_sketch, sketch) for sketch in variant_sketches], ["a", "b"]
    )
    actual = [
        row[0]
        for row in pairs_df.select(
            odd_sketch.estimate_jaccard(pairs_df.a, pairs_df.b)
        ).collect()
    ]
    base_set, *variant_sets = (shingles(text, 3) for text in texts)
    assert actual == pytest.approx(
        [len(base_set & variant) / len(base_set | variant) for variant in variant_sets],
        abs=0.04,
    )


def test_candidate_filter_has_full_recall_and_few_false_positives_in_dense_cluster():
    rng = random.Random(2)
    cluster_text = generate_text(7, 150)
    criteria = SimilarityCriteria(3, 85)
    texts = [
        replace_words(cluster_text, *rng.sample(range(150), rng.randint(2, 5)))
        for _ in range(300)
    ]
    text_array = pa.array(texts)
    shingle_sets = [shingles(text, 3) for text in texts]
    batch = pa.RecordBatch.from_struct_array(criteria.sketch(text_array))
    sketches = odd_sketch.Sketches.of(
        batch.append_column("parities", criteria.parities(text_array))
    )
    candidate_pairs = {
        (a, b)
        for b in range(300)
        for a in sketches.nearest_first(b, np.arange(b), criteria)
    }
    similar_pairs = {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(left & right) >= 85 * len(left | right)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs - similar_pairs) < len(texts)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(100, 700))]
    edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)]
    edges_df = spark.createDataFrame(edges, ["a", "b"]).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with staging(spark) as stage:
        actual = sorted(find_connected_components(edges_df, stage).collect())
    assert actual == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_rebatching_does_not_split_groups():
    keys = [[1, 1], [1], [], [2, 2], [2, 3, 4], [4], [5]]
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatch_by_group(batches, "key")
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1], [2, 2, 2], [3], [4, 4], [5]]
