"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit is predicted by a logistic classifier on byte n-grams
(Dietterich and Bakiri 1995). A text is assigned the language whose codeword has the lowest loss.
Each bit's loss is weighted by its classifier's accuracy on that language (Escalera et al. 2010).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from barcast.llm import frames, text

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<language string, language_score double, ambiguous boolean>"
_NGRAM_BYTES = (2, 3, 4)
_FEATURE_BITS = 16
_N_FEATURES = 2**_FEATURE_BITS
_TEXT_BATCH_BYTES = 2**16
_EXCERPT_WORDS = (1, 2, 4, 12)
_EPOCHS = 4
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    For `languages[i]`, `code[i]` is the +1/-1 codeword and `trust[i]` holds the per-bit decoding
    weights, which sum to 1.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins to language probabilities."""
        loss = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.code == sign)).T
            for sign in (-1, 1)
        )
        # Two codewords differ in about half their bits, so this is the log-odds of one such bit.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)

    def identify(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        # Column 0 represents UNDETERMINED, which argmax selects when all probabilities are zero.
        probs = np.zeros((len(texts), max(len(self.languages), 1) + 1))
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(rows_with_letters):
            margins = _compute_margins(
                _build_profiles(texts.take(rows_with_letters)), self.weights
            )
            probs[rows_with_letters, 1:] = self.decode(margins).round(6)
        second_score, top_score = np.sort(probs)[:, -2:].T
        return text.as_structs(
            language=pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            ),
            language_score=top_score,
            ambiguous=(top_score == 0) | (top_score - second_score < min_score_gap),
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 3000, seed: int = 0
) -> LanguageModel:
    """Train a classifier for `lang` on the full texts of at most `max_examples` rows.

    Rows are sampled by text hash, roughly balanced across languages, and only their n-gram counts
    are collected to the driver. Rows with a null `lang` or no letters are dropped, and duplicates
    count once. A model trained on no examples labels every text as undetermined.
    """
    labeled_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labeled_df = labeled_df.select(
        "lang", "text", xxhash64(lit(seed), "text").alias("draw")
    )
    with frames.staging(docs.sparkSession) as stage:
        hashes_df = stage(labeled_df.select("lang", "draw").distinct())
        lang_counts_df = stage(
            hashes_df.groupBy("lang").agg(count("*").alias("n_rows"))
        )
        expected_rank = (col("draw") / 2.0**64 + 0.5) * col("n_rows")
        sample_df = frames.salted_join(hashes_df, lang_counts_df, ["lang"], ["draw"])
        sample_df = sample_df.orderBy(expected_rank, "lang", "draw").limit(max_examples)
        train_df = labeled_df.join(
            broadcast(sample_df), ["lang", "draw"]
        ).dropDuplicates(["lang", "draw"])
        profiles = text.map_texts(
            docs, _build_training_profiles, "array<array<int>>", _TEXT_BATCH_BYTES
        )
        examples = train_df.select("lang", "draw", profiles.alias("profiles")).toArrow()
    return _fit_from_profiles(examples, seed)


def _fit_from_profiles(examples: pa.Table, seed: int) -> LanguageModel:
    """Fit the model using zero-copy views of the collected `profiles` column."""
    order = pc.sort_indices(examples, [("lang", "ascending"), ("draw", "ascending")])
    languages = examples["lang"].take(order).combine_chunks().dictionary_encode()
    labels = np.repeat(languages.indices.to_numpy(), 1 + len(_EXCERPT_WORDS))
    profile_lists = (examples["profiles"][row].values for row in order.to_pylist())
    profiles = [
        text.Ragged.of_sizes(
            doc_profiles.flatten().to_numpy().view(np.uint32),
            np.diff(doc_profiles.offsets),
        )
        for doc_profiles in profile_lists
    ]

    rng = np.random.default_rng(seed)
    codebook = generate_codewords(len(languages.dictionary), rng)
    weights = _fit_bit_classifiers(
        [row for doc_profiles in profiles for row in doc_profiles.rows()],
        codebook[labels],
        rng,
    )
    n_correct = np.ones(codebook.shape)
    for label, doc_profiles in zip(
        languages.indices.to_pylist(), profiles, strict=True
    ):
        n_correct[label] += (
            _compute_margins(doc_profiles, weights) * codebook[label] > 0
        ).sum(axis=0)
    bit_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages.dictionary.to_pylist()), codebook, bit_weights, weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Classify each full text, adding `language`, `language_score` (0 to 1) and `ambiguous`.

    A text is ambiguous if its top two scores differ by less than `min_score_gap`. Ties go to the
    language that sorts first. Texts with no letters, including null and empty ones, are labeled
    `und` with score 0 and marked ambiguous. The result depends only on the text, so IDs may be null
    or duplicated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = text.map_texts(
        docs,
        lambda texts: broadcast_model.value.identify(texts, min_score_gap),
        _PREDICTION_SCHEMA,
        _TEXT_BATCH_BYTES,
    )
    packed_df = frames.pack(docs, prediction.alias("verdict"))
    field_names = packed_df.schema["verdict"].dataType.names
    return frames.unpack(
        packed_df, {name: col("verdict")[name] for name in field_names}
    )


def generate_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return an exhaustive code for up to six languages, or else the best-separated random code."""
    if n_languages <= 6:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1

    def max_pairwise_similarity(codebook: np.ndarray) -> float:
        return (codebook @ codebook.T)[np.triu_indices(n_languages, 1)].max()

    shape = n_languages, math.ceil(10 * math.log2(n_languages))
    return min(
        (rng.choice([-1.0, 1.0], shape) for _ in range(200)),
        key=max_pairwise_similarity,
    )


def _build_profiles(texts: pa.Array) -> text.Ragged:
    """Build an L2-normalized vector of hashed letter and word-boundary n-grams for each text.

    Each entry packs the feature index into its high 16 bits and the square root of the feature's
    relative frequency into its low 16 bits.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast("string"), "   ", ""
    )
    raw = text.as_bytes(padded)
    ngrams = text.sliding_uint_view(
        np.where(text.is_letter(raw.values), raw.values, np.uint8(0)), 4
    )
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], raw.sizes)

    keys, counts = np.empty(0, np.uint32), np.empty(0)
    for start in range(0, len(ngrams), 16 * _TEXT_BATCH_BYTES):
        block = slice(start, start + 16 * _TEXT_BATCH_BYTES)
        new_keys, new_counts = _count_ngrams(ngrams[block].copy(), key_prefixes[block])
        keys = np.concatenate([keys, new_keys])
        counts = np.concatenate([counts, new_counts])
        if start:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
    offsets = np.searchsorted(keys, row_prefixes)
    totals = np.diff(np.r_[0, np.cumsum(counts)][offsets])
    values = np.sqrt(counts / np.repeat(totals, np.diff(offsets))) * 0xFFFF
    return text.Ragged(keys << 16 | values.astype(np.uint32), offsets)


def _count_ngrams(
    ngrams: np.ndarray, key_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # N-grams starting with two non-letters are uninformative and may extend into the next text.
    is_informative = (ngrams & 0xFFFF) > 0
    ngrams, key_prefixes = ngrams[is_informative], key_prefixes[is_informative]
    multipliers = text.odd_constants(len(_NGRAM_BYTES)).astype(np.uint32)
    keys = [
        key_prefixes
        | (ngrams & (256**n_bytes - 1)) * multiplier >> (32 - _FEATURE_BITS)
        for n_bytes, multiplier in zip(_NGRAM_BYTES, multipliers, strict=True)
    ]
    return np.unique(np.concatenate(keys), return_counts=True)


def _unpack_profile(profile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (profile >> 16).astype(np.intp), (profile & 0xFFFF).astype(
        np.float32
    ) / 0xFFFF


def _build_training_profiles(texts: pa.Array) -> pa.Array:
    """Build profiles for each full text and a few excerpts, so training covers short inputs too."""
    samples = []
    for full_text in texts.to_pylist():
        words = full_text.split()
        samples.append(full_text)
        for i, size in enumerate(_EXCERPT_WORDS, 1):
            start = len(words) * i // (len(_EXCERPT_WORDS) + 1)
            samples.append(" ".join(words[start : start + size]))
    samples_per_text = 1 + len(_EXCERPT_WORDS)
    profiles = _build_profiles(pa.array(samples))
    profile_lists = text.as_lists(profiles.values.view(np.int32), profiles.offsets)
    return text.as_lists(profile_lists, np.arange(len(texts) + 1) * samples_per_text)


def _compute_margins(profiles: text.Ragged, weights: np.ndarray) -> np.ndarray:
    features, values = _unpack_profile(profiles.values)
    nonempty_rows = np.flatnonzero(profiles.sizes)
    margins = np.zeros((len(profiles.sizes), len(weights)))
    for bit, coefs in enumerate(weights):
        margins[nonempty_rows, bit] = np.add.reduceat(
            coefs[features] * values, profiles.offsets[nonempty_rows]
        )
    return margins


def _fit_bit_classifiers(
    profiles: list[np.ndarray], targets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit a logistic regression per `targets` column with AdaGrad; return one weight row each."""
    weights = np.zeros((_N_FEATURES, targets.shape[1]), np.float32)
    sum_squared_grads = np.full(_N_FEATURES, 1e-4, np.float32)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(profiles)):
            features, values = _unpack_profile(profiles[i])
            active_weights = weights[features]
            errors = (
                targets[i].astype(np.float32) - np.tanh(values @ active_weights / 2)
            ) / 2
            sum_squared_grads[features] += values**2 * np.mean(errors**2)
            steps = _LEARNING_RATE * values / np.sqrt(sum_squared_grads[features])
            weights[features] = active_weights + np.outer(steps, errors)
    return np.ascontiguousarray(weights.T)
