"""Normalize leetspeak, inserted separators and repeated letters with a noisy-channel model.

Each input character has up to four candidates: the character itself, two letter substitutions, and
deletion. Each candidate has a channel cost. Viterbi decoding finds the path through this lattice
that minimizes the channel cost plus the character language model cost. All costs are in nats.

The model conditions on the previous three letters within a word, so each distinct word in a batch
is decoded only once, and decoding is vectorized across words.
"""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from barcast.llm import text
from barcast.runtime import ship_package

# Maps digits and symbols to the letters they commonly replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
}
# Characters inserted between letters to obfuscate a word.
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

TEXT_BATCH_BYTES = 2 * 2**20

_LEET_COST = 1.5
_SYMBOL_IN_WORD_COST = 3.0
_SEPARATOR_COST = 1.0
_ELONGATION_COST = 0.3
_DOUBLING_COST = 6.0

# Symbol IDs: 0 for a word boundary, 1-26 for a-z, and five buckets for all other letters.
_N_SYMBOLS = 32
_NGRAM_ORDER = 4
_N_STATES = _N_SYMBOLS ** (_NGRAM_ORDER - 1)
_NO_CHAR = -1


def fit_letter_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model and return the cost of each (state, symbol) transition.

    Spark aggregates the n-gram counts. There are at most 2**20, regardless of corpus size.
    """
    ship_package(docs.sparkSession)
    ngram_counts = (
        docs.select(coalesce("text", lit("")).alias("text"))
        .mapInArrow(_count_ngrams, "gram int, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_N_STATES * _N_SYMBOLS)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()

    # Witten-Bell smoothing: more distinct successors give the lower-order model more weight.
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        observed = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
        n_successors = np.maximum(np.count_nonzero(observed, axis=-1, keepdims=True), 1)
        probs = (observed + n_successors * probs) / (
            observed.sum(axis=-1, keepdims=True) + n_successors
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def deobfuscate(docs: DataFrame, letter_model: np.ndarray) -> DataFrame:
    """Add `restored`, the most likely plain text in lowercase. Null text gives an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(letter_model)
    restored = text.map_texts(
        docs,
        lambda texts: restore(texts, broadcast_model.value),
        "string",
        TEXT_BATCH_BYTES,
    )
    return docs.withColumn("restored", restored)


def restore(texts: pa.Array, letter_model: np.ndarray) -> pa.Array:
    """Deobfuscate an Arrow array of texts. See `deobfuscate`."""
    chunks, chunk_offsets = _split_into_chunks(texts)
    code_points = _to_code_points(chunks.dictionary)
    decoded = _viterbi(code_points, *_build_lattice(code_points), letter_model)
    byte_widths = np.digitize(decoded, [0, 0x80, 0x800, 0x10000])
    utf8_bytes = decoded[decoded != _NO_CHAR].tobytes().decode("utf-32-le").encode()
    offsets = np.r_[0, np.cumsum(byte_widths)][code_points.offsets]
    decoded_chunks = text.as_strings(
        text.Ragged(np.frombuffer(utf8_bytes, np.uint8), offsets)
    )
    joined = text.as_bytes(decoded_chunks.take(chunks.indices))
    return text.as_strings(text.Ragged(joined.values, joined.offsets[chunk_offsets]))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split lowercased texts before each word and return the chunks and each text's chunk offset.

    Runs of three or more single characters stay in one chunk, as they may be a spaced-out word.
    """
    raw = text.as_bytes(pc.utf8_lower(texts))
    words = text.split_words(raw, ~text.is_space(raw.values))
    first_char_stops = (
        words.starts + 1 + np.digitize(raw.values[words.starts], [0xC0, 0xE0, 0xF0])
    )
    tail_sizes = words.stops - first_char_stops
    is_single_char = (tail_sizes == 0) | (
        (tail_sizes == 1) & np.isin(raw.values[words.stops - 1], list(b".,;:!?"))
    )
    continues_run = np.r_[is_single_char & np.roll(is_single_char, 1), False]
    continues_run[words.offsets] = False
    joins_previous = continues_run & (
        np.roll(continues_run, 1) | np.roll(continues_run, -1)
    )
    is_boundary = np.zeros(len(raw.values) + 1, bool)
    is_boundary[words.starts[~joins_previous[:-1]]] = is_boundary[raw.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = text.as_strings(text.Ragged(raw.values, boundaries)).dictionary_encode()
    return chunks, np.searchsorted(boundaries, raw.offsets)


def _to_code_points(chunks: pa.Array) -> text.Ragged:
    utf32_bytes = text.as_bytes(chunks).values.tobytes().decode().encode("utf-32-le")
    return text.Ragged.of_sizes(
        np.frombuffer(utf32_bytes, np.int32), pc.utf8_length(chunks).to_numpy()
    )


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    symbols = np.where(
        np.strings.isalpha(code_points.view("U1")), 27 + code_points % 5, 0
    ).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_STATES * _N_SYMBOLS, np.int64)
    for batch in batches:
        for row_slice in text.iter_batch_slices(batch["text"], TEXT_BATCH_BYTES):
            chunks, _ = _split_into_chunks(batch["text"][row_slice])
            code_points = _to_code_points(chunks.dictionary)
            symbols = np.insert(
                _build_symbol_table()[code_points.values], code_points.offsets[1:], 0
            )
            ngrams = symbols.astype(np.int32)
            in_word = np.ones(len(symbols), bool)
            for lag in range(1, _NGRAM_ORDER):
                lagged = np.roll(symbols, lag)
                in_word &= lagged > 0
                ngrams += lagged * in_word * np.int32(_N_SYMBOLS**lag)
            chunk_counts = np.bincount(chunks.indices.to_numpy())
            np.add.at(counts, ngrams, np.repeat(chunk_counts, code_points.sizes + 1))
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams.astype(np.int32), "count": counts[ngrams]})


def _build_lattice(code_points: text.Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their costs. Unused slots have infinite cost."""
    chars = code_points.values
    sizes = code_points.sizes
    candidates = np.full((len(chars), 4), _NO_CHAR, np.int32)
    costs = np.full((len(chars), 4), np.inf, np.float32)
    candidates[:, 0], costs[:, 0] = chars, 0

    def any_before_and_after(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two flags per character: whether `mask` is set earlier and later in its chunk."""
        prefix_sums = np.r_[0, np.cumsum(mask, dtype=np.int32)]
        boundary_sums = prefix_sums[code_points.offsets]
        return prefix_sums[:-1] > np.repeat(boundary_sums[:-1], sizes), prefix_sums[
            1:
        ] < np.repeat(boundary_sums[1:], sizes)

    is_letter = _build_symbol_table()[chars] > 0
    is_leet = np.isin(chars, list(map(ord, LEET_SUBSTITUTIONS))) & np.logical_or(
        *any_before_and_after(is_letter)
    )
    is_interior = np.logical_and(*any_before_and_after(is_letter | is_leet))
    leet_positions = np.flatnonzero(is_leet)
    is_between_letters = np.logical_and(*any_before_and_after(is_letter))
    for leet_char, letters in LEET_SUBSTITUTIONS.items():
        positions = leet_positions[chars[leet_positions] == ord(leet_char)]
        costs[positions, 0] = _SYMBOL_IN_WORD_COST * (
            is_between_letters[positions] | leet_char.isdigit()
        )
        for arc, letter in enumerate(letters, 1):
            candidates[positions, arc], costs[positions, arc] = ord(letter), _LEET_COST

    costs[is_interior & np.isin(chars, list(map(ord, SEPARATORS))), 3] = _SEPARATOR_COST
    is_repeat = (chars == np.roll(chars, 1)) & (is_letter | is_leet)
    is_repeat[code_points.offsets[:-1]] = False
    costs[is_repeat, 3] = _DOUBLING_COST
    costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)), 3] = (
        _ELONGATION_COST
    )
    return candidates, costs


def _viterbi(
    code_points: text.Ragged,
    candidates: np.ndarray,
    costs: np.ndarray,
    letter_model: np.ndarray,
) -> np.ndarray:
    """Return each character's candidate on the minimum-cost path through its chunk."""
    starts, sizes = _find_ambiguous_spans(
        code_points, np.isfinite(np.minimum(costs[:, 1], costs[:, 3]))
    )
    span_ids = np.arange(len(starts))
    states = np.zeros(len(span_ids), np.int64)
    path_costs = np.zeros(len(span_ids), np.float32)
    paths, backpointers = span_ids, []
    for step in range(sizes.max(initial=0)):
        parents, arcs = np.nonzero(np.isfinite(costs[starts[span_ids] + step]))
        span_ids = span_ids[parents]
        states = states[parents]
        positions = starts[span_ids] + step
        chars = candidates[positions, arcs]
        is_emitted = chars != _NO_CHAR
        symbols = _build_symbol_table()[chars]
        ngrams = states * _N_SYMBOLS + symbols
        path_costs = (
            path_costs[parents]
            + costs[positions, arcs]
            + letter_model[ngrams] * is_emitted
        )
        states = np.where(is_emitted, ngrams % _N_STATES * (symbols > 0), states)
        is_final = sizes[span_ids] == step + 1
        path_costs[is_final] += letter_model[states[is_final] * _N_SYMBOLS]
        states[is_final] = 0

        best = _argmin_per_key(span_ids * _N_STATES + states, path_costs)
        backpointers.append(
            (
                paths[parents[best]],
                positions[best],
                chars[best],
                np.flatnonzero(is_final[best]),
            )
        )
        paths = np.flatnonzero(~is_final[best])
        span_ids = span_ids[best[paths]]
        states = states[best[paths]]
        path_costs = path_costs[best[paths]]

    decoded = code_points.values.copy()
    paths = paths[:0]
    for parents, positions, chars, completed_paths in reversed(backpointers):
        paths = np.concatenate([paths, completed_paths])
        decoded[positions[paths]] = chars[paths]
        paths = parents[paths]
    return decoded


def _find_ambiguous_spans(
    code_points: text.Ragged, is_ambiguous: np.ndarray, max_span_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each ambiguous span, splitting chunks at `max_span_size`."""
    n_spans = -(-code_points.sizes // max_span_size)
    span_indices = text.ranges(np.zeros_like(n_spans), n_spans)
    starts = np.repeat(code_points.offsets[:-1], n_spans) + max_span_size * span_indices
    sizes = np.diff(starts, append=len(is_ambiguous))
    ambiguous_spans = text.distinct(
        np.searchsorted(starts, np.flatnonzero(is_ambiguous), "right") - 1
    )
    return starts[ambiguous_spans], sizes[ambiguous_spans]


def _argmin_per_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct key, taking the first on ties."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    min_costs = np.minimum.reduceat(costs[order], group_starts)
    min_indices = np.flatnonzero(
        costs[order] == np.repeat(min_costs, np.diff(group_starts, append=len(keys)))
    )
    return order[min_indices[np.searchsorted(min_indices, group_starts)]]
