"""Read and write a corpus as files of Simple-8b encoded token ids.

A corpus is a folder of `.s8b` files plus a Parquet table, `manifest`, that defines their order.
Each task attempt writes to unique file names, and only the attempt that Spark accepts is recorded
in the manifest, so executor loss and speculative execution cannot corrupt the corpus.

Each file is little-endian and has these sections:

| Section | Type | Contents |
| --- | --- | --- |
| header | `_HEADER` | signature; counts of documents, blocks, words and escapes; escape width |
| doc ids | int64 | one per document |
| ends | int64 | cumulative token count at the end of each document |
| offsets | int64 pairs | first word and first escape of each block, and the totals |
| words | uint64 | the packed token ids |
| escapes | uint16 or uint32 | token ids too large for their slots |
| null mask | bool | per document, whether its `doc_id` is null |
"""

import os
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, substring

from barcast import config
from barcast.llm import frames, simple8b, text
from barcast.llm.tokenizing import shared_encoder
from barcast.operators.series import Series
from barcast.runtime import ship_package
from barcast.sources.files import Location

_SIGNATURE = b"S8BTOK01"
_HEADER = struct.Struct("<8s5Q")
_TEXT_BATCH_BYTES = 4 * 2**20
_DECODE_BATCH_SIZE = 2**18


class TokenFile(NamedTuple):
    """The contents of one token file. Document `i` ends at token offset `ends[i]`."""

    doc_ids: pa.Array
    ends: np.ndarray
    packed: simple8b.PackedArray

    def write(self, uri: str) -> None:
        words, offsets, escapes = self.packed
        counts = (
            len(self.ends),
            len(offsets) - 1,
            len(words),
            len(escapes),
            escapes.itemsize,
        )
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        is_null = np.asarray(self.doc_ids.is_null())
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path) as stream:
            stream.write(_HEADER.pack(_SIGNATURE, *counts))
            for section in (
                doc_ids,
                self.ends,
                offsets.ravel(),
                words,
                escapes,
                is_null,
            ):
                stream.write(section.view(np.uint8))

    @classmethod
    def read(cls, uri: str) -> "TokenFile":
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        with filesystem.open_input_stream(path) as stream:

            def read_array(dtype: str, count: int) -> np.ndarray:
                return np.frombuffer(
                    stream.read(count * np.dtype(dtype).itemsize), dtype, count
                )

            signature, *counts = _HEADER.unpack(stream.read(_HEADER.size))
            if signature != _SIGNATURE:
                raise ValueError(f"{uri} is not a file of token ids")
            n_docs, n_blocks, n_words, n_escapes, escape_bytes = counts
            doc_ids, ends = read_array("<i8", n_docs), read_array("<i8", n_docs)
            offsets = read_array("<i8", 2 * n_blocks + 2).reshape(-1, 2)
            words = read_array("<u8", n_words)
            escapes = read_array(f"<u{escape_bytes}", n_escapes)
            doc_ids = pa.array(doc_ids, mask=read_array("?", n_docs))
        return cls(doc_ids, ends, simple8b.PackedArray(words, offsets, escapes))


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, file_ids: int = 2**23
) -> DataFrame:
    """Tokenize every text, append `end_id`, and write the token ids in ascending `doc_id` order.

    `tokenizer_path` points to a `tokenizers` JSON file. `path` must not already contain a corpus,
    and must be accessible to executors through `pyarrow.fs`. A file is closed once it has at least
    `file_ids` tokens; documents never span files. Returns the manifest: `file`, `n_docs`, `n_ids`,
    and `start`, the number of tokens in earlier files.

    A null or empty text is encoded as just `end_id`. Every row is written, including duplicates.
    Rows with the same `doc_id` are ordered by text, and null ids sort last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = Location(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds a corpus")
    folder.make_folder()
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    sort_key = asc_nulls_last("doc_id")
    write_fn = partial(
        _write_files,
        uri=folder.uri,
        definition=definition,
        end_id=end_id,
        file_ids=file_ids,
    )
    with frames.staging(spark) as stage:
        files_df = stage(
            docs.select(
                col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
            )
            .repartitionByRange(sort_key, substring("text", 1, 32))
            .sortWithinPartitions(sort_key, "text")
            .mapInArrow(
                write_fn,
                "task int, number int, file string, n_docs bigint, n_ids bigint",
            )
        )
        totals_df = Series(files_df, ["task", "number"]).running_sum(
            "stop", col("n_ids")
        )
        manifest_df = totals_df.selectExpr(
            "file", "n_docs", "n_ids", "stop - n_ids AS start"
        )
        manifest_df.write.parquet((folder / "manifest").path)
    return spark.read.parquet((folder / "manifest").path)


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the number of tokens in all earlier documents. `ids` is an array or, if `as_bytes` is
    set, a binary value of little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    folder = Location(spark, path)
    ids_type = "binary" if as_bytes else "array<int>"
    return (
        spark.read.parquet((folder / "manifest").path)
        .select("file", "start")
        .repartition(config.get_shuffle_partitions(spark))
        .mapInArrow(
            partial(_read_files, uri=folder.uri, as_bytes=as_bytes),
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    definition: Broadcast,
    end_id: int,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    for index, shard in enumerate(
        _build_token_files(batches, definition.value, end_id, file_ids)
    ):
        file_name = f"tokens-{partition_id:06d}-{index:04d}-{uuid.uuid4().hex}.s8b"
        shard.write(f"{uri}/{file_name}")
        entry = {
            "task": np.int32([partition_id]),
            "number": np.int32([index]),
            "file": [file_name],
        }
        yield pa.record_batch(
            entry | {"n_docs": [len(shard.ends)], "n_ids": shard.ends[-1:]}
        )


def _build_token_files(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, file_ids: int
) -> Iterator[TokenFile]:
    doc_ids, sizes, ids = [], [], []

    def build_file() -> TokenFile:
        ends = np.cumsum(np.concatenate(sizes), dtype=np.int64)
        return TokenFile(
            pa.concat_arrays(doc_ids), ends, simple8b.encode(np.concatenate(ids))
        )

    for batch in batches:
        encoder = shared_encoder(definition)
        dtype = np.promote_types(encoder.dtype, np.min_scalar_type(end_id))
        for rows in text.iter_batch_slices(batch["text"], _TEXT_BATCH_BYTES):
            encoded = encoder.encode(batch["text"][rows])
            doc_ids.append(pa.concat_arrays([batch["doc_id"][rows]]))
            sizes.append(encoded.sizes + 1)
            ids.append(
                np.insert(encoded.values.astype(dtype), encoded.offsets[1:], end_id)
            )
            if sum(map(len, ids)) >= file_ids:
                yield build_file()
                doc_ids, sizes, ids = [], [], []
    if ids:
        yield build_file()


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = TokenFile.read(f"{uri}/{entry['file']}")
        offsets = np.r_[0, shard.ends]
        splits = np.flatnonzero(
            np.r_[True, np.diff(offsets[:-1] // _DECODE_BATCH_SIZE) > 0, True]
        )
        for start, stop in pairwise(splits):
            ids = simple8b.decode(shard.packed, offsets[start], offsets[stop])
            bounds = offsets[start : stop + 1] - offsets[start]
            if as_bytes:
                column = text.as_strings(
                    text.Ragged(ids.view(np.uint8), 4 * bounds)
                ).view("binary")
            else:
                column = text.as_lists(ids.view(np.int32), bounds)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:stop],
                    "start": entry["start"] + offsets[start:stop],
                    "n_tokens": np.diff(bounds),
                    "ids": column,
                }
            )
