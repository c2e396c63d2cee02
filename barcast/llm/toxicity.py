"""Toxicity scoring for deobfuscated texts.

Features record which words and stems a text contains, and which of them occur frequently: a stem
that appears once or twice in any long text is only informative at high frequency. Features that are
far more common in toxic examples are selected as *cues*. They are combined in a noisy-OR model,
where each has an independent probability of making a text toxic. A single clear insult is therefore
enough for a high score, and surrounding benign text cannot dilute it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, log, xxhash64

from barcast.llm import frames, text
from barcast.llm.deobfuscation import TEXT_BATCH_BYTES, fit_letter_model, restore

_STEM_BYTES = (4, 5, 6, 7)
# A term is frequent in a text if it is repeated and occurs at least once per this many words.
_FREQUENT_TERM_WORDS = 128
_FREQUENT_TERM_BIT = 2**62
_MIN_LIFT = 3
# Add this many clean examples to each cue's count, which shrinks the weights of rare cues.
_CLEAN_PSEUDOCOUNT = 2
_MIN_WEIGHT = 1e-3
_EM_ITERATIONS = 300
_FILTER_SIZE = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier: sorted `cues`, their `weights`, and a letter model for deobfuscation.

    A text is clean with probability `exp(-total)`, where `total` is `bias` plus its cues' weights.
    """

    letter_model: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        cue_filter = np.zeros(_FILTER_SIZE, bool)
        cue_filter[self.cues & (_FILTER_SIZE - 1)] = True
        rows, terms, n_words = _extract_terms(restore(texts, self.letter_model))
        candidates = np.flatnonzero(cue_filter[terms & (_FILTER_SIZE - 1)])
        rows, features = _extract_features(rows[candidates], terms[candidates], n_words)
        is_cue = text.isin_sorted(features, self.cues)
        weights = self.weights[np.searchsorted(self.cues, features[is_cue])]
        return pa.array(
            -np.expm1(-self.bias - np.bincount(rows[is_cue], weights, len(texts)))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, max_cues: int = 2048
) -> ToxicityModel:
    """Fit a letter model on all `docs` and a classifier on `labels` (`doc_id`, `toxic` 0 or 1).

    The classifier is trained on at most `max_examples` labelled ids, sampled by hash. Together
    with `max_cues`, this bounds the amount of data that is broadcast and collected.

    Labels with a null id or value, or with no matching document, are ignored. An id with multiple
    labels is toxic if any of them is toxic, and documents are deduplicated to one text per id.
    With no labels, every text scores 1/3.
    """
    letter_model = fit_letter_model(docs)
    model_bc = docs.sparkSession.sparkContext.broadcast(letter_model)
    features = text.map_texts(
        docs,
        lambda texts: _build_feature_sets(restore(texts, model_bc.value)),
        "array<bigint>",
        TEXT_BATCH_BYTES,
    )
    sample_df = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with frames.staging(docs.sparkSession) as stage:
        train_df = stage(
            docs.select("doc_id", "text")
            .join(broadcast(sample_df), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "toxic", features.alias("features"))
        )
        train_labels = train_df.select("doc_id", "toxic").toArrow().sort_by("doc_id")
        toxic = train_labels["toxic"].to_numpy()
        feature_df = train_df.select(
            "doc_id", "toxic", explode("features").alias("feature")
        )
        cues = _select_features(
            feature_df, int(toxic.sum()), int((1 - toxic).sum()), max_cues
        )
        hits = (
            feature_df.join(broadcast(cues), "feature")
            .select("doc_id", "feature")
            .toArrow()
        )

    hits = hits.sort_by([("doc_id", "ascending"), ("feature", "ascending")])
    rows = np.searchsorted(train_labels["doc_id"].to_numpy(), hits["doc_id"].to_numpy())
    cues, columns = np.unique(hits["feature"].to_numpy(), return_inverse=True)
    weights, bias = _fit_weights(rows, columns, toxic, len(cues))
    is_informative = weights >= _MIN_WEIGHT
    return ToxicityModel(
        letter_model, cues[is_informative], weights[is_informative], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with a document-level score from 0 to 1.

    The score depends only on the text, so ids may be null or duplicated. Null and empty texts get
    the minimum score, the same as any text without cues.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score = text.map_texts(
        docs, lambda texts: model_bc.value.score(texts), "double", TEXT_BATCH_BYTES
    )
    return docs.withColumn("toxicity", score)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each row.

    Repeated letters are collapsed, since an elongated word hides which letters were really doubled.
    """
    raw = text.as_bytes(texts)
    is_run_start = np.r_[True, raw.values[1:] != raw.values[:-1], True][
        : len(raw.values) + 1
    ]
    is_run_start[raw.offsets] = True
    offsets = raw.offsets - np.searchsorted(np.flatnonzero(~is_run_start), raw.offsets)
    data = raw.values[is_run_start[:-1]]
    words = text.split_words(text.Ragged(data, offsets), text.is_letter(data))

    word_rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    rows = [word_rows]
    hashes = [words.hashes().values]
    prefixes = text.sliding_uint_view(data, 8)[words.starts]
    sizes = words.stops - words.starts
    for n_bytes in _STEM_BYTES:
        eligible = np.flatnonzero(sizes >= n_bytes)
        word_rows = word_rows[eligible]
        prefixes = prefixes[eligible]
        sizes = sizes[eligible]
        rows.append(word_rows)
        hashes.append(text.mix64(prefixes & (256**n_bytes - 1)))
    return (
        np.concatenate(rows),
        np.concatenate(hashes).view(np.int64),
        np.diff(words.offsets),
    )


def _extract_features(
    rows: np.ndarray, terms: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, term) pairs, plus a copy of each frequent term with one bit flipped."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    counts = np.diff(np.flatnonzero(is_first), append=len(rows))
    rows, terms = rows[is_first], terms[is_first]
    is_frequent = (counts > 1) & (counts * _FREQUENT_TERM_WORDS >= n_words[rows])
    return (
        np.r_[rows, rows[is_frequent]],
        np.r_[terms, terms[is_frequent] ^ _FREQUENT_TERM_BIT],
    )


def _build_feature_sets(texts: pa.Array) -> pa.Array:
    rows, features = _extract_features(*_extract_terms(texts))
    sizes = np.bincount(rows, minlength=len(texts))
    return text.as_lists(
        *text.Ragged.of_sizes(features[np.argsort(rows, kind="stable")], sizes)
    )


def _select_features(
    feature_df: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> DataFrame:
    """Select the most discriminative toxic features that meet the support and lift thresholds."""
    lift = (col("toxic") / (n_toxic + 1)) / ((col("clean") + 1) / (n_clean + 1))
    return (
        feature_df.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .filter((col("toxic") >= 3) & (lift >= _MIN_LIFT))
        .orderBy(desc(col("toxic") * log(lift)), "feature")
        .limit(max_cues)
        .select("feature")
    )


def _fit_weights(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR weights and bias by expectation maximisation.

    The bias is the last coefficient. Three pseudo-examples without cues, one of them toxic, keep it
    finite when all training examples belong to the same class.
    """
    rows = np.concatenate([rows, np.arange(len(labels) + 3)])
    columns = np.concatenate([columns, np.full(len(labels) + 3, n_cues)])
    labels = np.concatenate([labels, [1, 0, 0]])
    smoothed_counts = (
        np.bincount(columns) + np.r_[np.full(n_cues, _CLEAN_PSEUDOCOUNT), 0]
    )
    probabilities = np.full(n_cues + 1, 0.1)
    for _ in range(_EM_ITERATIONS):
        predictions = -np.expm1(np.bincount(rows, np.log1p(-probabilities)[columns]))
        probabilities *= (
            np.bincount(columns, (labels / predictions)[rows]) / smoothed_counts
        )
    weights = -np.log1p(-probabilities)
    return weights[:-1], float(weights[-1])
