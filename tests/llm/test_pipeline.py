import zlib

import pytest

import corpus_pipeline
from barcast.llm import queries
from tests.llm.corpus import (
    collected,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows

OTHER_SYLLABLES = ("zu", "gha", "wex", "by", "qui", "ff", "jo")


@pytest.fixture(scope="module")
def item_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("items")
    benchmark_df = spark.createDataFrame(
        [(0, generate_text("item", 25))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, item_dir, tmp_path):
    clean_rows = [(n, generate_text(n, 120), "one", f"s{n % 3}") for n in range(60)]
    clean_rows += [
        (n, generate_text(n, 120, OTHER_SYLLABLES), "two", None) for n in range(60, 90)
    ]
    clean_rows += [
        (90, generate_text(90, 30_000), None, "s0"),
        (None, generate_text(91, 50), None, None),
    ]
    no_letter_rows = [(100, None), (101, ""), (102, "12 345")]
    duplicate_rows = [
        (110, clean_rows[0][1]),
        (111, replace_words(clean_rows[1][1], 7)),
        clean_rows[2],
    ]
    contaminated_rows = [
        (120, f"{generate_text(120, 900)} {generate_text('item', 25)}")
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, clean_rows + no_letter_rows + duplicate_rows + contaminated_rows
        ),
        "size",
        "kept",
    )
    docs.write.parquet(f"{item_dir}/documents.parquet")

    result = collected(corpus_pipeline.run(spark, item_dir, str(tmp_path)))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == docs.columns for df in stage_dfs)
    stage_rows = list(map(collected, stage_dfs))
    language_filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [row["doc_id"] for row in rows] for rows in stage_rows
    )
    assert language_filtered_ids == [0, 1, 2, *range(2, 91), 110, 111, 120, None]
    assert deduplicated_ids == [*range(91), 120, None]
    assert decontaminated_ids == [*range(91), None]
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and max(map(mixed_ids.count, mixed_ids)) == 3
    )
    assert [row["doc_id"] for row in result] == mixed_ids
    assert len({(row["shard"], row["slot"]) for row in result}) == len(result)
    assert {(row["SIZE"], row["KEPT"]) for row in result} == {("extra", "extra")}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, item_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_documents_df(spark, []), item_dir
        ).collect()
        == []
    )


def test_language_filter_keeps_all_texts_with_letters_when_unlabelled(spark):
    docs = create_documents_df(spark, [(1, "words"), (2, "123"), (3, None)])
    filtered_df = corpus_pipeline.keep_clear_languages(spark, docs, "")
    assert filtered_df.select("doc_id").collect() == [(1,)]


def test_predicts_language_on_held_out_sample_corpus(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    rows = queries.language_predictions(spark, medium_dir).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) > 0.98 * len(rows)


def test_predicts_toxicity_on_held_out_sample_corpus(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = scores_df.join(queries.read(spark, large_dir, "labels"), "doc_id")
    confusion_matrix = {
        row[:2]: row[2]
        for row in labelled_df.groupBy("toxic", "predicted").count().collect()
    }
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix.get((1, 0), 0), confusion_matrix.get((0, 1), 0)
    )
