"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat 2010), with escapes.

The low four bits of each 64-bit word hold a selector that divides the other 60 into equal slots.
An all-ones slot is an escape: its value is the next entry in a separate array, so an outlier does
not force wider slots for adjacent values. Each block of `BLOCK_SIZE` values starts a new word, and
per-block word and escape offsets allow any range of blocks to be decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 1024

# Slots per word and bits per slot, by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_CHUNK_SIZE = 256 * BLOCK_SIZE


class PackedArray(NamedTuple):
    """A Simple-8b encoded array.

    Row `b` of `offsets` holds the word and escape offsets of block `b`. A final row marks the end.
    """

    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> PackedArray:
    """Encode uint16 or uint32 values. Escaped values keep the input dtype."""
    words = [np.empty(0, np.uint64)]
    sizes = [np.zeros((1, 2), np.int64)]
    escapes = [values[:0]]
    for chunk_start in range(0, len(values), _CHUNK_SIZE):
        chunk = values[chunk_start : chunk_start + _CHUNK_SIZE]
        selectors = _choose_selectors(chunk)
        is_word_start = _mark_word_starts(selectors)
        starts = np.flatnonzero(is_word_start)
        packed, is_escaped = _pack(chunk, starts, selectors[starts])
        block_starts = np.arange(0, len(chunk), BLOCK_SIZE)
        counts = [
            np.add.reduceat(mask, block_starts) for mask in (is_word_start, is_escaped)
        ]
        words.append(packed)
        sizes.append(np.column_stack(counts))
        escapes.append(chunk[is_escaped])
    return PackedArray(
        np.concatenate(words), np.concatenate(sizes).cumsum(0), np.concatenate(escapes)
    )


def decode(packed: PackedArray, start: int, stop: int) -> np.ndarray:
    """Decode the values in `[start, stop)` as uint32, reading only the blocks that contain them."""
    start_offsets = packed.offsets[start // BLOCK_SIZE]
    stop_offsets = packed.offsets[-(-stop // BLOCK_SIZE)]
    words = packed.words[start_offsets[0] : stop_offsets[0]]
    selectors = (words & 15).astype(np.uint8)
    ends = np.cumsum(SLOTS[selectors])
    values = np.empty(ends[-1] if len(ends) else 0, np.uint32)
    is_escaped = np.zeros(len(values), bool)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions = ends[word_indices] + np.arange(-SLOTS[selector], 0)[:, None]
        slots = (words[word_indices] >> _shifts(selector)) & _all_ones(selector)
        values[positions] = slots
        if BITS[selector]:
            is_escaped[positions[slots == _all_ones(selector)]] = True
    values[is_escaped] = packed.escapes[start_offsets[1] : stop_offsets[1]]
    return values[start % BLOCK_SIZE :][: stop - start]


def _all_ones(selector: int) -> int:
    return 2 ** int(BITS[selector]) - 1


def _shifts(selector: int) -> np.ndarray:
    return (4 + BITS[selector] * np.arange(SLOTS[selector])).astype(np.uint64)[:, None]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Choose the selector that minimizes bytes per value for a word starting at each position."""
    best_selectors = np.full(len(values), len(SLOTS) - 1, np.uint8)
    min_cost = np.full(len(values), 8, np.float32)
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), len(values)
    )
    for selector, n_slots in enumerate(SLOTS.tolist()):
        if n_slots > len(values):
            continue
        n_escapes = _window_sums(values >= max(_all_ones(selector), 1), n_slots)
        # Zero-bit slots cannot encode an escape, and a word of mostly escapes saves no space.
        is_usable = n_escapes <= (n_slots // 2 if BITS[selector] else 0)
        if not is_usable.any():
            continue
        cost = (8 + n_escapes * np.float32(values.itemsize)) / n_slots
        is_usable &= remaining_in_block[: len(cost)] >= n_slots
        improved_indices = np.flatnonzero(is_usable & (cost < min_cost[: len(cost)]))
        best_selectors[improved_indices], min_cost[improved_indices] = (
            selector,
            cost[improved_indices],
        )
    return best_selectors


def _window_sums(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in each sliding window of size `width`, which must be below 256."""
    flags = mask.view(np.uint8)
    sums, current_width = flags, 1
    for digit in f"{width:b}"[1:]:
        sums = sums[:-current_width] + sums[current_width:]
        current_width = 2 * current_width
        if digit == "1":
            sums = sums[:-1] + flags[current_width:]
            current_width = current_width + 1
    return sums


def _mark_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Mark the values that start a word, vectorized across all blocks."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE > 0) & (positions < len(selectors))
        ]
    return is_word_start


def _pack(
    values: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = selectors.astype(np.uint64)
    is_escaped = np.zeros(len(values), bool)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices] + np.arange(SLOTS[selector])[:, None]
        slots = np.minimum(values[positions].astype(np.uint64), _all_ones(selector))
        is_escaped[positions[slots == _all_ones(selector)]] = True
        words[word_indices] |= np.bitwise_or.reduce(slots << _shifts(selector))
    return words, is_escaped
