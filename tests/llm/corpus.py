"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "to", "mi", "ren", "sho", "lu", "é", "dan", "vi", "pe", "or", "ñu")

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "id",
    "tag",
    "row",
    "salt",
    "n_rows",
    "edges",
    "content",
    "count",
    "draw",
    "a.b",
)


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{position}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text`, and optionally `lang` and `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal names and with `output_columns`, the latter in upper case."""
    names = (*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns))
    return docs.select("*", *(lit("extra").alias(name) for name in names))


def collected(df: DataFrame) -> list[dict]:
    """Collect rows sorted by `doc_id`, nulls last, asserting that passthrough columns are preserved."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    if set(INTERNAL_COLUMN_NAMES) & set(df.columns):
        assert all(
            row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES
        )
    return sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
