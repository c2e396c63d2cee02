import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from barcast.llm import simple8b, tokenizing
from barcast.llm.token_files import TokenFile, read_tokens, write_tokens
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("dtype", [np.uint16, np.uint32])
@pytest.mark.parametrize("count", [0, 1, 239, 1024, 1025, 300_000])
def test_simple8b_round_trips_full_array_and_slices(dtype, count):
    rng = np.random.default_rng(count)
    max_value = np.iinfo(dtype).max
    widths = np.repeat(
        rng.integers(0, max_value.bit_length() + 1, count // 300 + 1), 300
    )[:count]
    values = rng.integers(0, 2**widths).astype(dtype)
    values[rng.random(count) < 0.002] = max_value
    packed = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(packed, 0, count), values)
    for start, stop in np.sort(rng.integers(0, count + 1, (10, 2))):
        assert np.array_equal(simple8b.decode(packed, start, stop), values[start:stop])


def test_simple8b_word_layout_and_outlier_escaping():
    packed = simple8b.encode(np.array([1, 2, 50_000, *[3] * 12], np.uint16))
    assert [f"{word:016x}" for word in packed.words] == ["333333333333f215"]
    assert list(packed.escapes) == [50_000]
    assert list(simple8b.encode(np.zeros(360, np.uint16)).words) == [0, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 20_000)
    parts = [
        *"ab s\n\t\r.,!'1é×ж中\x00\x1c\x85\xa0 　",
        "  ",
        "'ll",
        "😀",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    with open(tokenizer_path(name), encoding="utf-8") as file:
        encoder = tokenizing.Encoder(file.read())
    for size in (0, 3, 40, 40, 40):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, size))) for _ in range(400)
        ]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [row.tolist() for row in encoded.rows()] == reference_token_ids(
            texts, name
        )


def test_uncached_words_are_tokenized_in_batches(monkeypatch):
    texts = [" ".join(f"wörd{n}" for n in range(2000))]
    request_sizes = []
    original_ask = tokenizing.Encoder._ask

    def record_request_size(encoder, request):
        request_sizes.append(len(request))
        return original_ask(encoder, request)

    monkeypatch.setattr(tokenizing.Encoder, "_ask", record_request_size)
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoded = tokenizing.Encoder(file.read()).encode(pa.array(texts))
    assert [row.tolist() for row in encoded.rows()] == reference_token_ids(texts)
    assert sum(request_sizes) < 100


def test_out_of_vocabulary_bytes_do_not_misalign_token_ids():
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "Ġ": 2, "ab": 3}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["ab xxa b", "x", " b ab", " xxa"]
    encoded = tokenizing.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [row.tolist() for row in encoded.rows()] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [(-5, None), (0, ""), *((n, generate_text(n, n)) for n in range(1, 200))]
    rows += [
        (200, "a"),
        (200, "a"),
        (200, "b"),
        (2**40, generate_text(0, 120_000)),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "start", "ids")
    path = f"{tmp_path}/a corpus"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest = write_tokens(
            docs, path, tokenizer_path(), end_id=70_000, file_ids=500
        )
    assert manifest.count() >= 8

    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "a corpus/tokens-000000-0000-lost.s8b").write_bytes(b"?" * 64)
    ids = [
        token_ids + [70_000]
        for token_ids in reference_token_ids(text for _, text in rows)
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert read_tokens(spark, path).orderBy("start").collect() == expected
    as_bytes = read_tokens(spark, path, as_bytes=True).filter("doc_id = 7").first().ids
    assert np.frombuffer(as_bytes, "<u4").tolist() == ids[8]

    with pytest.raises(ValueError, match="not a file of token ids"):
        TokenFile.read(f"{path}/tokens-000000-0000-lost.s8b")
    with pytest.raises(FileExistsError):
        write_tokens(docs, path, tokenizer_path(), end_id=2)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_tokens(
        create_documents_df(spark, []), str(tmp_path), tokenizer_path(), end_id=2
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
