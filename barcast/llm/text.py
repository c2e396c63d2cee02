"""Vectorised word splitting, shingling and hashing for Arrow text columns."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from barcast.runtime import ship_package

_LANE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN = 64


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.r_[0, np.cumsum(sizes, dtype=np.int64)])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged.of_sizes(self.values[ranges(self.offsets[rows], sizes)], sizes)


class Words(NamedTuple):
    """Word spans: word `i` is `data[starts[i]:stops[i]]`, and `offsets` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.stops), self.offsets)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    n_bytes: int = 2**20,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in batches of about `n_bytes`."""
    ship_package(docs.sparkSession)

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_batch_slices(texts, n_bytes)]
        )

    return apply_in_batches(coalesce("text", lit("")))


def iter_batch_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole rows, each covering about `n_bytes`."""
    batch_ids = as_bytes(texts).offsets[:-1] // n_bytes
    boundaries = np.flatnonzero(np.r_[True, batch_ids[1:] != batch_ids[:-1], True])
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def as_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of a string or binary column that has no nulls."""
    column = texts.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)
    return Ragged(values[offsets[0] : offsets[-1]], offsets - offsets[0])


def as_strings(texts: Ragged) -> pa.Array:
    """Convert ragged bytes to an Arrow string array (the inverse of `as_bytes`)."""
    buffers = [
        None,
        pa.py_buffer(texts.offsets.astype(np.int32)),
        pa.py_buffer(texts.values),
    ]
    return pa.Array.from_buffers(pa.string(), len(texts.offsets) - 1, buffers)


def as_structs(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Check whether each value occurs in `sorted_keys`, which must be in ascending order."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_constants(count: int) -> np.ndarray:
    """Return fixed pseudo-random odd numbers. Multiplying by one is a bijection modulo 2**64."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        | 1
    )


def sliding_uint_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return the `width`-byte little-endian unsigned integer at each position of `data`."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, eight bytes at a time."""
    uint64_view = sliding_uint_view(data, 8)
    sizes = stops - starts
    hashes = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    active = np.flatnonzero(sizes <= _LONG_SPAN)
    for offset in range(0, _LONG_SPAN, 8):
        remaining = sizes[active] - offset
        lane = (
            uint64_view[starts[active] + offset] & _LANE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ lane)
        active = active[remaining > 8]
    for span in np.flatnonzero(sizes > _LONG_SPAN):
        digest = hashlib.blake2b(
            data[starts[span] : stops[span]], digest_size=8
        ).digest()
        hashes[span] = int.from_bytes(digest)
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Flag space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def is_letter(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 bytes of A-Z, a-z and all non-ASCII characters except common punctuation."""
    mask = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    latin_punct = np.flatnonzero(data[:-1] == 0xC2)  # U+0080 to U+00BF
    lead_indices = np.flatnonzero((data[:-2] | 1) == 0xE3)
    wide_punct = lead_indices[
        data[lead_indices + 1] == 0x80
    ]  # U+2000 to U+203F, U+3000 to U+303F
    mask[latin_punct[:, None] + np.arange(2)] = False
    mask[wide_punct[:, None] + np.arange(3)] = False
    return mask


def split_words(texts: Ragged, in_word: np.ndarray) -> Words:
    """Split each text into maximal runs of bytes flagged by `in_word`."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(texts.values, starts, stops, np.searchsorted(starts, texts.offsets))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    raw = as_bytes(pc.ascii_lower(texts))
    return split_words(raw, ~is_space(raw.values))


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric words, ignoring punctuation and whitespace."""
    raw = as_bytes(pc.utf8_lower(texts))
    return split_words(raw, is_letter(raw.values) | is_digit(raw.values))


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` words. A shorter non-empty text produces a single shingle."""
    n_words = word_hashes.sizes
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(len(n_words))
    padded = np.zeros(
        len(word_hashes.values) + (width - 1) * (len(n_words) + 1), np.uint64
    )
    padded[ranges(starts, n_words)] = word_hashes.values
    n_windows = len(padded) - width + 1
    sums = sum(
        padded[i : i + n_windows] * coeff
        for i, coeff in enumerate(odd_constants(width))
    )
    sizes = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return Ragged.of_sizes(mix64(sums[ranges(starts, sizes)]), sizes)
