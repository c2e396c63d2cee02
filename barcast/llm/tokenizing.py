"""Encode texts with the `tokenizers` library, caching the token ids of frequent words.

A byte-level BPE tokenizer pre-tokenizes a text with a fixed regex and encodes each part separately.
Splitting a text where that regex is guaranteed to split therefore leaves its token ids unchanged,
and most of the resulting *pieces* are cache hits. Other tokenizer types receive whole texts.
"""

import json
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barcast.llm import text

_MAX_KNOWN_BYTES = 48 * 2**20
_REQUEST_BYTES = 2**16
_JOINED_PIECES = 32
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@[]{}'


class Encoder:
    """Encodes text columns as token ids, given the JSON `definition` of a tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._can_cut = _splits_by_byte_level_pattern(config)
        self._token_bytes = (
            _token_bytes(config["model"], vocabulary) if self._can_cut else None
        )
        max_token_id = max(vocabulary.values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._known = pa.array([], pa.string())
        self._known_ids = self._ask(self._known)
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> text.Ragged:
        """Return the token ids of each text, without adding special tokens."""
        if not self._can_cut:
            ids = self._ask(texts)
            return text.Ragged(ids.values.to_numpy(), ids.offsets.to_numpy())
        raw = text.as_bytes(texts)
        split_points = _find_safe_split_points(raw)
        pieces = text.as_strings(
            text.Ragged(raw.values, split_points)
        ).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, raw.offsets)]
        return text.Ragged(ids.values.to_numpy(), offsets)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces via the cache, evicting its least-used half when it is full."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_KNOWN_BYTES:
            hot_idx = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._known, self._known_ids = self._known.take(
                hot_idx
            ), self._known_ids.take(hot_idx)
            self._uses = self._uses[hot_idx] // 2
        piece_idx = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_idx >= 0)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[hits]] = hits
        self._uses[hits] += 1

        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, self._ask_joined(misses)])
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        return self._known_ids.take(cache_idx)

    def _ask_joined(self, pieces: pa.Array) -> pa.Array:
        """Encode like `_ask`, but concatenate pieces that the pre-tokenizer will split again.

        The library's per-text overhead exceeds the cost of encoding a word. Tokens are mapped back
        to pieces by byte length. If the lengths do not add up, the pieces are encoded separately.
        """
        if self._token_bytes is None or not len(pieces):
            return self._ask(pieces)
        raw = text.as_bytes(pieces)
        split_points = _find_safe_split_points(
            text.Ragged(raw.values, raw.offsets[[0, -1]])
        )
        is_boundary = ~text.isin_sorted(raw.offsets, split_points)
        is_boundary[::_JOINED_PIECES] = is_boundary[-1] = True
        ids = self._ask(
            text.as_strings(text.Ragged(raw.values, raw.offsets[is_boundary]))
        ).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        if not len(token_ends) or token_ends[-1] != len(raw.values):
            return self._ask(pieces)
        return text.as_lists(ids, np.searchsorted(token_ends, raw.offsets, "right"))

    def _ask(self, texts: pa.Array) -> pa.Array:
        values, sizes = [np.empty(0, self.dtype)], []
        for rows in text.iter_batch_slices(texts, _REQUEST_BYTES):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), self.dtype))
            sizes.extend(map(len, ids))
        return text.as_lists(*text.Ragged.of_sizes(np.concatenate(values), sizes))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return Encoder(definition)


def _splits_by_byte_level_pattern(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    separators = set(_PUNCTUATION.decode() + " \t\n\v\f\r")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or separators & set(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _token_bytes(model: dict, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return each byte-level token's length in bytes, or `None` if it cannot be inferred."""
    unsupported = (
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported)):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    for token, token_id in vocabulary.items():
        # Model tokens use one character per byte, whereas added tokens are plain text.
        sizes[token_id] = len(token if token in model["vocab"] else token.encode())
    return sizes


@cache
def _build_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of two-byte suffixes known to end in a non-space and in a letter."""
    is_visible, is_letter = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(0x21, 0x500)):
        *lead_bytes, last_byte = character.encode()
        lead_idx = lead_bytes or slice(None)
        is_visible[lead_idx, last_byte] = (
            character.isprintable() and not character.isspace()
        )
        is_letter[lead_idx, last_byte] = character.isalpha()
    return is_visible, is_letter


def _find_safe_split_points(raw: text.Ragged) -> np.ndarray:
    """Find text boundaries, whitespace after a non-space, and punctuation after a letter."""
    data = raw.values
    punct_table = np.isin(np.arange(256), list(_PUNCTUATION)).tobytes()
    masks = text.is_space(data), np.frombuffer(
        data.tobytes().translate(punct_table), bool
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[raw.offsets] = True
    for suffix_table, is_separator in zip(_build_suffix_tables(), masks, strict=True):
        positions = np.flatnonzero(is_separator[2:])
        is_split[2:][
            positions[suffix_table[data[positions], data[1:][positions]]]
        ] = True
    return np.flatnonzero(is_split)
