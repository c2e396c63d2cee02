"""DuckDB reference queries for the splitting jobs."""

from barcast.plans.shared_sql import (
    LATEST_BARS,
    HAS_VALID_FEATURES,
    PRICE_PAIRS,
    format_each,
)

_TRAIN_VAL_TEST_SPLIT_EXPR = """CASE
    WHEN row_no <= 3 * n_rows // 5 THEN 'train'
    WHEN row_no <= 3 * n_rows // 5 + (n_rows - 3 * n_rows // 5) // 2 THEN 'val'
    ELSE 'test'
END AS split"""


def numbered(relation: str, order_by: str, partition_clause: str = "") -> str:
    return f"""(
        SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by}) AS row_no,
            count(*) OVER ({partition_clause}) AS n_rows
        FROM {relation}
    )"""


HOLDOUT_SPLIT = f"""
    SELECT symbol, date, row_no,
        CASE WHEN row_no <= 9 * (4 * n_rows // 5) // 10 THEN 'train'
            WHEN row_no <= 4 * n_rows // 5 THEN 'val' ELSE 'test'
        END AS split
    FROM {numbered(LATEST_BARS, "date, symbol")}
"""

SERIES_SPLIT = f"""
    SELECT symbol, date, row_no, n_rows, {_TRAIN_VAL_TEST_SPLIT_EXPR}
    FROM {numbered(LATEST_BARS, "date", "PARTITION BY symbol")}
"""

UNSCALED_SPLITS = f"""
    SELECT symbol, date, {_TRAIN_VAL_TEST_SPLIT_EXPR}, * EXCLUDE (symbol, date, row_no, n_rows)
    FROM {numbered(PRICE_PAIRS, "date, symbol")}
"""

UNPACKED_TEST_ROWS = f"""
    SELECT row_id, model_name, label, len(features)::INT AS n_features,
        {format_each("if(len(features) = 23, features[{0}], NULL) AS x{0}", range(1, 24))}
    FROM scaled_rows WHERE split = 'test'
"""

SPLIT_SHAPES = f"""
    SELECT model_name, split, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share,
        min(len(features))::INT AS min_width, max(len(features))::INT AS max_width,
        count(*) FILTER (isfinite(label) AND {HAS_VALID_FEATURES}) AS n_usable
    FROM scaled_rows GROUP BY 1, 2
"""
