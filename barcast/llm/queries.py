"""Queries that run each corpus operator on a data directory and return one row per document.

The directory must contain `documents.parquet` (doc_id, text, lang, source). Some queries also need
`benchmark.parquet` (item_id, text) or `labels.parquet` (doc_id, toxic).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from barcast.llm import spans
from barcast.llm.decontamination import find_contamination
from barcast.llm.language import fit_language_model, identify_languages
from barcast.llm.lines import remove_repeated_lines
from barcast.llm.mixing import mix_sources
from barcast.llm.near_duplicates import find_near_duplicates
from barcast.llm.odd_sketch import SimilarityCriteria
from barcast.llm.repeats import remove_repeats
from barcast.llm.sharding import assign_shards, shard_for_key
from barcast.llm.token_files import read_tokens, write_tokens
from barcast.llm.toxicity import fit_toxicity, score_toxicity
from barcast.sources.tables import table_path
from barcast.sources.workspace import Workspace

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    return remove_repeats(read(spark, data_dir), length=200).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        spans.total_size(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    docs = read(spark, data_dir).select(
        "doc_id",
        (_n_bytes() + 1).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(docs, SHARDS, shuffle_by=["doc_id"])
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def token_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all texts to token id files, then read back each document's offset and checksum.

    `tokenizer_dir` must contain `byte_bpe_50k.json` and defaults to the `TOKENIZER_DIR`
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    path = Workspace(spark, output).path("tokens")
    write_tokens(read(spark, data_dir), path, tokenizer_path, end_id=2)
    tokens = read_tokens(spark, path, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using three-word shingles and an 85% Jaccard similarity threshold."""
    grouped = find_near_duplicates(
        read(spark, data_dir), SimilarityCriteria(shingle_words=3, percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum containment."""
    contamination = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        zeroifnull(array_max("matches.containment")).alias("containment"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read(spark, data_dir)
    held_out = _fold(5) == 0
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read(spark, data_dir)
    held_out = _fold(4) == 2
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
        "ambiguous",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and sentences from each text and report the removed bytes."""
    return remove_repeated_lines(read(spark, data_dir)).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        spans.total_size(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        "removed",
        col("kept_text").alias("text"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    mixed = mix_sources(read(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_repeats=3)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def _n_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("bigint")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
