"""MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham 2014) of shingle sets.

Each MinHash sample flips one bit of a bitmap. Samples that two documents share cancel when their
bitmaps are XORed, so the remaining bits reflect only the samples that differ. The estimate is
therefore most accurate for the highly similar pairs that matter here, at two bits per sample.

The estimate needs an error margin, which admits false positives well below the threshold. These are
pruned with a *parity bitmap*, in which every shingle flips one bit. The Hamming distance between
two parity bitmaps never exceeds the size of the sets' symmetric difference (Sandes et al. 2020), so
this filter has no false negatives.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, greatest, least, lit, log

from barcast.llm import text

N_SAMPLES = 512
SKETCH_BITS = 1024
PARITY_BITS = 4096
SKETCH_SCHEMA = (
    "struct<n_shingles bigint, digest binary, bands array<bigint>, odd array<bigint>>"
)

_PERMUTATIONS = text.odd_constants(N_SAMPLES).astype(np.uint32)[:, None]
_SAMPLE_NUMBERS = np.arange(N_SAMPLES, dtype=np.uint64) << 32
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityCriteria:
    """Criteria for treating two documents as near duplicates.

    Attributes:
        shingle_words: Words per shingle. A text with fewer words produces one shingle.
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        miss_rate: False negative rate of LSH banding at the similarity threshold. The odd sketch
            filter adds less than this rate on top. Both rates drop steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 10 <= self.percent <= 100:
            raise ValueError("percent must be between 10 and 100")

    @property
    def banding(self) -> tuple[int, int]:
        """The band count and samples per band, using the longest bands that satisfy `miss_rate`."""
        similarity = min(self.percent / 100, 0.999)
        for band_size in range(16, 0, -1):
            n_bands = math.ceil(
                math.log(self.miss_rate) / math.log1p(-(similarity**band_size))
            )
            if n_bands * band_size <= N_SAMPLES:
                return n_bands, band_size
        raise ValueError(
            f"{N_SAMPLES} samples cannot keep a miss rate of {self.miss_rate}"
        )

    @cached_property
    def max_odd_bits(self) -> float:
        """A probabilistic upper bound on the odd sketch Hamming distance of near duplicates."""
        similarity = self.percent / 100
        expected_flips = 2 * N_SAMPLES * (1 - similarity)
        decay = math.exp(-2 * expected_flips / SKETCH_BITS)
        sampling_variance = 4 * N_SAMPLES * similarity * (1 - similarity) * decay**2
        collision_variance = (
            SKETCH_BITS / 4 * (1 - decay**2) - expected_flips * decay**2
        )
        z_score = math.sqrt(-2 * math.log(self.miss_rate))
        return SKETCH_BITS / 2 * (1 - decay) + z_score * math.sqrt(
            sampling_variance + collision_variance
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text in ascending order."""
        hashes = text.hash_shingles(
            text.split_on_whitespace(texts).hashes(), self.shingle_words
        )
        return [text.distinct(row) for row in hashes.rows()]

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two `shingle_sets` meets the threshold."""
        n_shared = np.count_nonzero(text.isin_sorted(left, right))
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def may_hold(self, left: Column, right: Column) -> Column:
        """Build a cheap similarity prefilter for two sketch structs with `n_shingles` and `odd`."""
        sizes = left["n_shingles"], right["n_shingles"]
        sizes_compatible = 100 * least(*sizes) >= self.percent * greatest(*sizes)
        return sizes_compatible & (
            hamming_distance(left["odd"], right["odd"]) <= self.max_odd_bits
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a `SKETCH_SCHEMA` struct per text. The digest identifies its shingle set."""
        shingle_sets = self.shingle_sets(texts)
        samples = text.mix64(
            np.array([_compute_min_hashes(hashes) for hashes in shingle_sets])
            | _SAMPLE_NUMBERS
        )
        n_bands, band_size = self.banding
        bands = samples[:, : n_bands * band_size].reshape(-1, band_size).sum(axis=1)

        row_indices = np.arange(len(shingle_sets) + 1)
        bit_indices = (samples % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * row_indices[:-1, None]
        flip_counts = np.zeros(SKETCH_BITS * len(shingle_sets), np.uint8)
        np.add.at(flip_counts, bit_indices.ravel(), np.uint8(1))
        return text.as_structs(
            n_shingles=[len(hashes) for hashes in shingle_sets],
            digest=[
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ],
            bands=text.as_lists(bands.view(np.int64), row_indices * n_bands),
            odd=text.as_lists(
                np.packbits(flip_counts & 1).view(np.int64),
                row_indices * (SKETCH_BITS // 64),
            ),
        )

    def parities(self, texts: pa.Array) -> pa.Array:
        """Compute a parity bitmap per text by flipping one bit for each distinct shingle."""
        bit_indices = (
            (hashes % PARITY_BITS).astype(np.intp)
            for hashes in self.shingle_sets(texts)
        )
        flip_counts = (
            np.bincount(indices, minlength=PARITY_BITS).astype(np.uint8)
            for indices in bit_indices
        )
        return pa.array(
            [np.packbits(counts & 1).tobytes() for counts in flip_counts], pa.binary()
        )


class Sketches(NamedTuple):
    """Shingle set sizes, odd sketches and parity bitmaps for a record batch within a task."""

    sizes: np.ndarray
    bitmaps: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Sketches":
        buffers = (
            batch["odd"].flatten().to_numpy(),
            text.as_bytes(batch["parities"]).values,
        )
        words = (buffer.view(np.uint64).reshape(len(batch), -1) for buffer in buffers)
        return cls(batch["n_shingles"].to_numpy(), *words)

    def nearest_first(
        self, query_index: int, candidates: np.ndarray, criteria: SimilarityCriteria
    ) -> np.ndarray:
        """Return the indices in `candidates` that may match row `query_index`, nearest first.

        Applies the same checks as `SimilarityCriteria.may_hold`, then the parity bitmap filter.
        """
        size = self.sizes[query_index]
        sizes = self.sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, sizes) >= criteria.percent * np.maximum(size, sizes)
        ]
        sketch_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[query_index]
        ).sum(axis=1)
        candidates = candidates[sketch_distances <= criteria.max_odd_bits]
        parity_distances = np.bitwise_count(
            self.parities[candidates] ^ self.parities[query_index]
        ).sum(1, np.int64)
        total_sizes = size + self.sizes[candidates]
        is_close = 100 * (total_sizes - parity_distances) >= criteria.percent * (
            total_sizes + parity_distances
        )
        return candidates[is_close][np.argsort(parity_distances[is_close])]


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two odd sketches."""
    return sum(
        bit_count(left[word].bitwiseXOR(right[word]))
        for word in range(SKETCH_BITS // 64)
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two odd sketches."""
    estimate = 1 + SKETCH_BITS / (4 * N_SAMPLES) * log(
        1 - 2 * hamming_distance(left, right) / SKETCH_BITS
    )
    return greatest(estimate, lit(0.0))


def _compute_min_hashes(hashes: np.ndarray) -> np.ndarray:
    values = hashes.astype(np.uint32) | 1
    min_hashes = np.full(N_SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = _PERMUTATIONS * values[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes
