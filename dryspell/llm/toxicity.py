"""Toxicity classification based on compression distance.

Each text window is compressed with one dictionary trained on toxic text and one trained on non-toxic text.
Calibration maps the difference in compressed size (the gain) to a log-likelihood ratio and sets the document-level
threshold. It uses out-of-fold gains, so no text is measured with dictionaries that were trained on it.
"""

import heapq
import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    xxhash64,
)

from dryspell.llm.dictionaries import WordOccurrences, make_window_gain_fn
from dryspell.llm.rows import materialize, unwrap_row, wrap_row

SAMPLE_DOCUMENTS = 5000
SAMPLE_BYTES = 10 * 2**20
WINDOW_BYTES = 64

_NUM_FOLDS = 5
# Gains are clipped to this range.
_LOWEST_GAIN, _HIGHEST_GAIN = -2, 8


class Model(NamedTuple):
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_bytes: int
    # A window's log-likelihood ratio per gain bin, and the logistic regression weights for `_build_features`.
    evidence: np.ndarray
    weights: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    window_bytes: int = WINDOW_BYTES,
) -> Model:
    """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Samples up to `sample_documents` full texts per class by id hash, totalling at most `sample_bytes` per class.
    Near-duplicates count once. Null labels are ignored, and an id with conflicting labels is treated as toxic. If
    either class has no examples, the model scores all texts with the prior (the smoothed fraction of toxic labels).
    """
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = materialize(
        doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    prior = (class_counts.get(True, 0) + 0.5) / (sum(class_counts.values()) + 2)
    sample = list(
        _drop_near_duplicates(
            _sample_documents(docs, doc_labels, sample_documents, sample_bytes)
        )
    )
    texts = [text for text, _ in sample]
    is_toxic = np.array([label for _, label in sample], bool)

    occurrences = WordOccurrences(texts)
    folds = np.arange(len(texts)) % _NUM_FOLDS
    gains = [None] * len(texts)
    for fold in range(_NUM_FOLDS):
        gain_fn = make_window_gain_fn(
            *occurrences.train(is_toxic & (folds != fold), ~is_toxic & (folds != fold)),
            window_bytes,
        )
        gains[fold::_NUM_FOLDS] = [
            _bin_gains(gain_fn(text)) for text in texts[fold::_NUM_FOLDS]
        ]
    return Model(
        *occurrences.train(is_toxic, ~is_toxic),
        window_bytes,
        *_calibrate(gains, is_toxic, prior),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add `score`, the probability that the document is toxic, and `predicted`, 1 if `score` >= 0.5 and 0 otherwise.

    Texts that are null or contain no letters or digits score 0. Rows are scored independently, and duplicates are
    preserved.
    """

    @arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gain_fn = make_window_gain_fn(
            model.toxic_dictionary, model.ordinary_dictionary, model.window_bytes
        )
        for texts in batches:
            binned_gains = (_bin_gains(gain_fn(text.as_py())) for text in texts)
            log_odds = [
                (
                    _build_features(model.evidence[bins]) @ model.weights
                    if len(bins)
                    else -np.inf
                )
                for bins in binned_gains
            ]
            yield pa.array(_logistic(np.array(log_odds)), pa.float64())

    # Wrap the UDF in a generator so that a downstream filter does not evaluate it again.
    scored = wrap_row(docs).select(
        "row",
        explode_outer(array(predict_toxicity(_words(col("row.text"))))).alias("score"),
    )
    return unwrap_row(
        scored, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
    )


def _words(text: Column) -> Column:
    padded = concat(lit(" "), lower(coalesce(text, lit(""))), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}\p{N}]+", " ").cast("binary")


def _sample_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> list[tuple[bytes, bool]]:
    """Sample normalized texts from each class, checking sizes first to collect at most `max_bytes` per class."""
    toxic, non_toxic = (
        labels.where(condition).orderBy(xxhash64("doc_id")).limit(max_docs)
        for condition in ("toxic", "!toxic")
    )
    candidates = docs.select("doc_id", "text").join(
        broadcast(toxic.union(non_toxic)), "doc_id"
    )
    candidates = candidates.select(
        "toxic", xxhash64("text").alias("draw"), _words(col("text")).alias("words")
    )
    candidates = materialize(
        candidates.selectExpr("*", "length(words) AS size").distinct()
    )
    sample = []
    for label in (True, False):
        class_df = candidates.where(
            f"toxic = {label} AND size BETWEEN 2 AND {max_bytes}"
        )
        sizes = class_df.select("draw", "size").orderBy("draw").take(max_docs)
        cumulative_sizes = accumulate(row.size for row in sizes)
        if hashes := [
            row.draw
            for row, total in zip(sizes, cumulative_sizes)
            if total <= max_bytes
        ]:
            sample += (
                class_df.where(col("draw") <= hashes[-1])
                .select("draw", "words", "toxic")
                .collect()
            )
    return [(bytes(words), label) for _, words, label in sorted(sample)]


def _drop_near_duplicates(
    sample: Sequence[tuple[bytes, bool]],
) -> Iterator[tuple[bytes, bool]]:
    """Deduplicate each class with bottom-k MinHash sketches, so repeated texts do not inflate word frequencies."""
    seen = set()
    for text, label in sample:
        words = text.split()
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(5))))
        sketch = {
            (label, shingle_hash)
            for shingle_hash in heapq.nsmallest(4, set(map(zlib.crc32, shingles)))
        }
        if len(sketch & seen) < 2:
            yield text, label
        seen |= sketch


def _bin_gains(gains: np.ndarray) -> np.ndarray:
    return np.clip(gains, _LOWEST_GAIN, _HIGHEST_GAIN) - _LOWEST_GAIN


def _build_features(log_ratios: np.ndarray) -> np.ndarray:
    """Build the feature vector: intercept, score of the most toxic span, and log length.

    Longer texts contain higher-scoring spans by chance. A fixed length penalty corrects for this, because the
    effect cannot be learned from a sample of similar-length texts.
    """
    prefix_sums = np.cumsum(np.append(0, log_ratios))
    log_length = np.log(len(log_ratios))
    max_span_score = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
    return np.array([1, np.arcsinh(max_span_score) - log_length / 3, log_length])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    binned_gains: Sequence[np.ndarray], is_toxic: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit per-bin log-likelihood ratios and logistic regression weights, correcting the intercept to `prior`."""
    num_bins = _HIGHEST_GAIN - _LOWEST_GAIN + 1
    prior_log_odds = np.log(prior / (1 - prior))
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(num_bins), np.array([prior_log_odds, 0, 0])
    histograms = np.array(
        [np.bincount(bins, minlength=num_bins) for bins in binned_gains]
    )
    bin_counts = np.array(
        [histograms[is_toxic].sum(axis=0), histograms[~is_toxic].sum(axis=0)]
    )
    window_counts = bin_counts.sum(axis=1, keepdims=True)
    likelihoods = bin_counts / window_counts + 1 / window_counts.sum()
    log_ratios = np.log(likelihoods[0] / likelihoods[1])
    # Enforce monotonicity for non-negative gains, even if some bins are empty in the sample.
    log_ratios[-_LOWEST_GAIN:] = np.maximum.accumulate(log_ratios[-_LOWEST_GAIN:])

    features = np.array([_build_features(log_ratios[bins]) for bins in binned_gains])
    weights = np.zeros(3)
    ridge = np.diag([1e-3, 1, 1])
    for _ in range(25):
        probabilities = _logistic(features @ weights)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (is_toxic - probabilities) - ridge @ weights
        )
    weights[0] += prior_log_odds - np.log(is_toxic.sum() / (~is_toxic).sum())
    return log_ratios, weights
