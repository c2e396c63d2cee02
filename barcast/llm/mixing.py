"""Mix sources to target weights, sampling documents with the cube method.

With a sampling rate of 2.4, each document in a source is included twice, plus a third time with
probability 0.4. The fractional part is resolved by balanced sampling, so both word and document
counts match their expected values. The flight phase runs on blocks within each source. Undecided
units are pooled and the phase is repeated until one small landing problem remains per source.
"""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from barcast.llm import cube, frames
from barcast.llm.frames import KEY, Stage
from barcast.operators.series import Series
from barcast.runtime import ship_package

type Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Add the word counts `size`, `source_size` and per-source `target`, and the sampled `copies`.

    Args:
        docs: Documents with a `source` column; null is treated as its own source. Words are
            delimited by ASCII whitespace, and a null text has none. Rows with the same ID, text and
            source are all counted and get the same number of copies. IDs may be null.
        weights: Mapping from source to weight; omitted sources get 0. A sequence is assigned
            round-robin to the sources sorted by name, nulls last.
        share: Size of the mix as a fraction of the total word count.
        max_repeats: Maximum copies per document. Any shortfall caused by this cap is redistributed
            to the other sources by weight. A source with no words contributes nothing.
        seed: Random seed. The same seed and input give the same result on any cluster.
        block_rows: Approximate number of documents per flight-phase block.
    """
    if block_rows < 2 * cube.LANDING_UNITS:
        raise ValueError(f"block_rows must be at least {2 * cube.LANDING_UNITS}")
    ship_package(docs.sparkSession)
    # Wrap the source in a non-null struct so joins are null-safe and the null source sorts last.
    source_key = struct(isnull("source").alias("unnamed"), col("source").alias("name"))
    key_cols = [source_key.alias("source"), *frames.key_columns()]
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )
    with frames.staging(docs.sparkSession) as stage:
        units = stage(docs.groupBy(*key_cols, word_count.alias("size")).count())
        source_sizes_df = units.groupBy("source").agg(
            count("*").alias("n_rows"), F.sum(expr("size * count")).alias("source_size")
        )
        sources_df = _with_targets(
            stage(_with_weights(stage(source_sizes_df), weights)), share, max_repeats
        )
        rate = least(zeroifnull(try_divide("target", "source_size")), lit(max_repeats))
        rates_df = frames.salted_join(units, sources_df, ["source"], KEY).withColumns(
            {"sure": floor(rate), "chance": rate - floor(rate)}
        )
        copies = expr("int(sure + chance) AS copies")
        sampled_df = _draw(rates_df.drop("weight"), seed, block_rows, stage)
        plan_df = frames.materialize_to_scratch(
            sampled_df.select("source", *KEY, "size", "source_size", "target", copies)
        )
    packed_df = frames.pack(docs, *key_cols).join(plan_df, ["source", *KEY], "left")
    result_cols = ("size", "source_size", "target", "copies")
    return frames.unpack(packed_df, {name: col(name) for name in result_cols})


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of the `mix_sources` output `copies` times."""
    return mixed_df.withColumn("copies", explode(array_repeat("copies", col("copies"))))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("weights must be finite and not negative")
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("name")) for name in weights)
        )
        position = array_position(
            names, struct(col("source.name").cast("string").alias("name"))
        )
        return sources_df.withColumn(
            "weight", lit([0.0, *values])[position.cast("int")]
        )
    numbered_df = Series(
        frames.pack(sources_df, "source.*"), ["unnamed", "name"]
    ).numbered()
    weight = lit(values)[((col("row_no") - 1) % len(values)).cast("int")]
    return frames.unpack(numbered_df, {"weight": weight})


def _with_targets(sources_df: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    Increase the words per unit of weight until the word budget is met or all sources are capped.
    """
    capacity = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        remaining_words = share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, capacity))
        )
        next_estimate = sources_df.select(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = next_estimate


def _draw(units: DataFrame, seed: int, block_rows: int, stage: Stage) -> DataFrame:
    """Resolve each inclusion probability (`chance`) to 0 or 1 by balanced sampling.

    `n_rows` is an upper bound on the number of undecided units in a source.
    """
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    n_blocks = ceil(col("n_rows") / block_rows)
    decided_df = units.limit(0)
    for iteration in itertools.count():
        block_id = pmod(_seeded_hash(seed, iteration, *KEY), n_blocks)
        blocks_df = units.withColumns(
            {
                "block": _seeded_hash(seed, iteration, "source", block_id),
                "lands": n_blocks == 1,
            }
        )
        sampled_df = stage(
            blocks_df.groupBy("source", "block").applyInArrow(
                _fly_block, blocks_df.schema
            )
        )
        decided_df = decided_df.union(
            sampled_df.filter(~is_undecided).select(decided_df.columns)
        )
        units = sampled_df.filter(is_undecided).withColumn(
            "n_rows", n_blocks * cube.LANDING_UNITS
        )
        if units.isEmpty():
            return decided_df


def _seeded_hash(seed: int, iteration: int, *columns: Column | str) -> Column:
    return xxhash64(lit(seed), lit(iteration), *columns)


def _fly_block(units: pa.Table) -> pa.Table:
    units = units.sort_by([(name, "ascending") for name in KEY])
    rng = np.random.default_rng(units["block"][0].as_py() % 2**64)
    sizes = units["size"].to_numpy()
    counts = units["count"].to_numpy()
    balancing_vars = np.column_stack([sizes * counts, counts]).astype(np.float64)
    inclusion_probs = cube.run_flight_phase(
        units["chance"].to_numpy(), balancing_vars, rng
    )
    if units["lands"][0].as_py():
        inclusion_probs = cube.run_landing_phase(inclusion_probs, balancing_vars, rng)
    return units.set_column(
        units.column_names.index("chance"), units.field("chance"), [inclusion_probs]
    )
