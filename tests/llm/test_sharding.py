from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from barcast.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.llm.corpus import (
    collected,
    create_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import settings


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    boundary_keys = spark.createDataFrame(
        [(0,), (-1,), (2**63 - 1,), (-(2**63),)], "key bigint"
    )
    keys = boundary_keys.union(spark.range(500).select(xxhash64("id")))
    for key, shard in keys.select("key", jump_hash(col("key"), shards)).collect():
        assert shard == reference_jump_hash(key, shards)


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    assignments = spark.range(34_000).select(
        shard_for_key("id", 16).alias("a"), shard_for_key("id", 17).alias("b")
    )
    counts = {
        (a, b): count for a, b, count in assignments.groupBy("a", "b").count().collect()
    }
    assert all(b in (a, 16) for a, b in counts)
    assert sum(counts[a, 16] for a in range(16)) == pytest.approx(2000, rel=0.08)
    assert all(counts[a, a] == pytest.approx(2000, rel=0.08) for a in range(16))


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n}") for n in range(2000)]
    sharded_df = assign_shards(create_documents_df(spark, rows), 5)
    assert_contiguous_slots(collected(sharded_df))
    assert not uses_python_udf(sharded_df)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert collected(
            assign_shards(create_documents_df(spark, rows[::-1], 7), 5)
        ) == collected(sharded_df)


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_duplicate_and_null_keys_get_same_shard_and_distinct_slots(spark, key):
    edge_cases = [
        (1, None),
        (2, None),
        (None, ""),
        (None, "a"),
        *[(3, "a")] * 40,
        (4, generate_text(0, 90_000)),
    ]
    rows = collected(
        assign_shards(
            with_conflicting_columns(
                create_documents_df(spark, edge_cases), "shard", "slot"
            ),
            4,
            key,
        )
    )
    assert len(rows) == len(edge_cases)
    assert_contiguous_slots(rows)
    assert len({(row[key], row["shard"]) for row in rows}) == len(
        {row[key] for row in rows}
    )
    assert assign_shards(create_documents_df(spark, []), 4, key).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs = create_documents_df(spark, [(n, str(n)) for n in range(300)])
    write_shards(assign_shards(docs, 3), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(slots) > 50 and slots == list(range(len(slots)))
