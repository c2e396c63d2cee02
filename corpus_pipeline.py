"""A five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All but the last preserve the input schema.

Every stage accepts nulls in any column, duplicate rows and empty input, which yields empty output.
Extra columns pass through unchanged, even if their names collide with an operator's output columns;
only `shard` and `slot` are overwritten, by the last stage.
"""

from pyspark.sql import DataFrame, SparkSession

from barcast.llm.decontamination import find_contamination
from barcast.llm.frames import pack
from barcast.llm.language import fit_language_model, identify_languages
from barcast.llm.mixing import mix_sources, explode_copies
from barcast.llm.near_duplicates import keep_one_per_group
from barcast.llm.queries import SHARDS, SOURCE_WEIGHTS, read
from barcast.llm.sharding import assign_shards
from barcast.sources.workspace import Workspace


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The model is trained on `lang`. If that column is all null, every text with a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    classified_df = identify_languages(_pack_document(docs), model)
    return classified_df.filter("NOT ambiguous").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% overlap of five-word shingles).

    Rows with the same ID and text are deduplicated. Distinct texts with a shared or null ID are
    evaluated independently, and null IDs sort last. Texts without words belong to no group and
    are kept.
    """
    return keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a `benchmark` item's five-word shingles."""
    flagged_df = find_contamination(
        _pack_document(docs), read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero to three copies of each."""
    mixed_df = mix_sources(_pack_document(docs, "source"), SOURCE_WEIGHTS)
    return explode_copies(mixed_df).select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. All copies of a document are assigned to the same shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage's result as a table under `output`."""
    workspace = Workspace(spark, output)
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs


def _pack_document(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in `document` to avoid name collisions."""
    return pack(docs, "doc_id", "text", *extra_columns).withColumnRenamed(
        "row", "document"
    )
