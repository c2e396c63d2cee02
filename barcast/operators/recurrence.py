"""Linear recurrences of the form x = decay * previous x + inflow, over series of any length.

Exponential, adaptive and Wilder moving averages all have this form. Consecutive steps compose into
a single step, so each segment of a long series reduces to two coefficients, which give the exact
value at every segment boundary (Blelloch, "Prefix sums and their applications", 1990). Averages
therefore never reset at a boundary.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, lag, lead, lit, row_number, when
from pyspark.sql.types import DoubleType, StructField, StructType

from barcast.operators.segments import OVERLAP_COL, SEGMENT_COL
from barcast.operators.series import Series
from barcast.runtime import cached, ship_package
from barcast.sources.workspace import materialize

_OPENS, _CLOSES = "_opens_piece", "_closes_piece"


class RecurrenceStep(NamedTuple):
    """Per-row coefficients of a recurrence. The value before a series' first row is 0."""

    decay: Column
    inflow: Column


def solve_recurrences(
    series: Series,
    df: DataFrame,
    *stages: Mapping[str, RecurrenceStep],
    shared: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each named recurrence. Values on overlap rows are undefined.

    `df` is `series.rows` plus any window columns that the first stage uses. Later stages may use
    the results of earlier stages and the columns in `shared`.
    """
    sort_cols = [*series.piece, *series.order_by]
    df = df.withColumn(_OPENS, lag(OVERLAP_COL, 1, True).over(series.window))
    if not series.segments.cuts:
        for steps in stages:
            df = _scan(df, sort_cols, steps)
        return df.drop(_OPENS)

    segmented_df = df.withColumn(
        _CLOSES, lead(OVERLAP_COL, 1, True).over(series.window)
    )
    segmented_df = segmented_df.filter(series.segments.is_cut & ~col(OVERLAP_COL))
    required_cols = [*sort_cols, _OPENS, _CLOSES, *shared]
    # Shuffle the multi-segment series once for all stages; materialize each stage's carry-in.
    with cached(segmented_df) if len(stages) > 1 else nullcontext():
        for steps in stages:
            carry_in_df = materialize(
                _compute_carry_in_values(series, segmented_df, steps)
            )
            df = _scan(
                series.attach(df, carry_in_df),
                sort_cols,
                _apply_carry_in(steps),
                df.columns,
            )
            segmented_df = _scan(
                series.attach(segmented_df, carry_in_df),
                sort_cols,
                _apply_carry_in(steps),
                required_cols,
            )
            required_cols = [*required_cols, *steps]
    return df.drop(_OPENS)


def _compute_carry_in_values(
    series: Series, df: DataFrame, steps: Mapping[str, RecurrenceStep]
) -> DataFrame:
    """Compute `_carried_<name>`, the value just before each segment of a multi-segment series."""
    # The cumulative decay applied to a segment's carry-in value is itself a recurrence.
    decay_steps = {
        f"_kept_{name}": RecurrenceStep(
            step.decay, when(col(_OPENS), step.decay).otherwise(0.0)
        )
        for name, step in steps.items()
    }
    zero_state_steps = {f"_gained_{name}": step for name, step in steps.items()}
    sort_cols = [*series.piece, *series.order_by]
    coefficients_df = _scan(
        df, sort_cols, decay_steps | zero_state_steps, keep=[*series.piece, _CLOSES]
    ).filter(_CLOSES)
    series_window = Window.partitionBy(*series.by).orderBy(SEGMENT_COL)
    end_values_df = _scan(
        coefficients_df.withColumn(_OPENS, row_number().over(series_window) == 1),
        [*series.by, SEGMENT_COL],
        {
            name: RecurrenceStep(col(f"_kept_{name}"), col(f"_gained_{name}"))
            for name in steps
        },
    )
    carry_in_cols = (
        lag(name).over(series_window).alias(f"_carried_{name}") for name in steps
    )
    return end_values_df.select(*series.piece, *carry_in_cols)


def _apply_carry_in(steps: Mapping[str, RecurrenceStep]) -> dict[str, RecurrenceStep]:
    """Return `steps` with the decayed carry-in added to the inflow of each segment's first row."""
    adjusted_steps = {}
    for name, step in steps.items():
        carry_in = when(col(_OPENS), step.decay * col(f"_carried_{name}"))
        adjusted_steps[name] = RecurrenceStep(
            step.decay, step.inflow + coalesce(carry_in, lit(0.0))
        )
    return adjusted_steps


def _scan(
    df: DataFrame,
    sort_cols: Sequence[str],
    steps: Mapping[str, RecurrenceStep],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Stream each partition through the recurrences, resetting the state to 0 at `_OPENS` rows."""
    ship_package(df.sparkSession)
    keep, names = list(keep or df.columns), list(steps)
    decays = [when(col(_OPENS), 0.0).otherwise(step.decay) for step in steps.values()]
    sorted_df = df.sortWithinPartitions(*sort_cols).select(
        *keep,
        array(*decays).alias("_decays"),
        array(*(step.inflow for step in steps.values())).alias("_inflows"),
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros(len(names))
        for batch in filter(len, batches):
            decay, inflow = (
                batch[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(names))
                for name in ("_decays", "_inflows")
            )
            values = _prefix_scan(decay, inflow, state)
            state = values[-1]
            yield pa.record_batch(
                [*batch.select(keep).columns, *values.T], names=keep + names
            )

    result_fields = [StructField(name, DoubleType()) for name in names]
    return sorted_df.mapInArrow(
        scan_partition, StructType(sorted_df.schema.fields[: len(keep)] + result_fields)
    )


def _prefix_scan(
    decay: np.ndarray, inflow: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute the value after each row with a vectorized prefix scan at strides 1, 2, 4, ..."""
    decay = np.vstack([np.zeros_like(initial_state), decay])
    value = np.vstack([initial_state, inflow])
    stride = 1
    while stride < len(value):
        # Mask zero decays so an overflow in one series cannot leak into the next as 0 * infinity.
        value[stride:] += decay[stride:] * np.where(
            decay[stride:] == 0, 0.0, value[:-stride]
        )
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return value[1:]
