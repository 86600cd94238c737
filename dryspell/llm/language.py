"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994)."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from dryspell.llm.rows import unwrap_row, wrap_row
from dryspell.operators.keyed import top_per_key

UNDETERMINED = "und"
# Together with `profile_size`, this limits the size of the profiles collected to the driver and broadcast.
MAX_LANGUAGES = 1000
SAMPLE_PER_LANGUAGE = 5000
PROFILE_SIZE = 2000
DOCUMENT_SIZE = 300
MIN_SCORE = 0.4

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Each n-gram is encoded as one integer that packs up to three 21-bit code points.
_CODE_POINT_BITS = 21
_CHARS_PER_CHUNK = 2**18


class Profiles(NamedTuple):
    """Language profiles: sorted language names and one entry per (n-gram, language) pair, sorted by n-gram."""

    languages: list[str]
    size: int
    ngrams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def nearest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the closest language by out-of-place distance and its score, given n-grams ranked by frequency."""
        if not len(ranked_ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        match_starts = np.searchsorted(self.ngrams, ranked_ngrams)
        match_counts = (
            np.searchsorted(self.ngrams, ranked_ngrams, "right") - match_starts
        )
        doc_ranks = np.repeat(np.arange(len(ranked_ngrams)), match_counts)
        entry_indices = (
            np.arange(len(doc_ranks))
            + (match_starts - np.cumsum(match_counts) + match_counts)[doc_ranks]
        )
        # An n-gram missing from a profile gets the maximum penalty of `size`, so only matches need to be scored.
        penalty_reductions = np.maximum(
            self.size - np.abs(self.ranks[entry_indices] - doc_ranks), 0
        )
        max_distance = self.size * len(ranked_ngrams)
        distances = max_distance - np.bincount(
            self.language_numbers[entry_indices],
            penalty_reductions,
            len(self.languages),
        )
        return self.languages[distances.argmin()], float(
            1 - distances.min() / max_distance
        )


def learn_profiles(
    docs: DataFrame,
    profile_size: int = PROFILE_SIZE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> Profiles:
    """Rank the `profile_size` most frequent 1- to 3-grams for each `lang`, breaking ties by code point.

    Languages with more than `sample_per_language` documents are downsampled to roughly that many by text hash.
    Duplicates are counted once, and rows with a null text or language are ignored.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "text").where("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    doc_count_map = create_map(
        *(lit(item) for entry in doc_counts.items() for item in entry)
    ).cast("map<string,bigint>")
    sample = labelled.where(
        pmod(xxhash64("text"), doc_count_map[col("lang")]) < sample_per_language
    ).distinct()
    ngram_counts = (
        sample.selectExpr("lang", "make_valid_utf8(text) AS text")
        .sortWithinPartitions("lang")
        .mapInArrow(_count_by_language, "lang string, ngram bigint, uses bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("uses").alias("uses"))
    )
    entries = (
        top_per_key(
            ngram_counts, ["lang"], ["uses DESC", "ngram"], profile_size, "rank"
        )
        .toArrow()
        .sort_by("ngram")
    )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    return Profiles(
        list(languages),
        profile_size,
        entries["ngram"].to_numpy(),
        language_indices,
        entries["rank"].to_numpy() - 1,
    )


def predict_language(
    docs: DataFrame, profiles: Profiles, document_size: int = DOCUMENT_SIZE
) -> DataFrame:
    """Add `lang_pred` and `score` based on the `document_size` most frequent n-grams in each document's full text.

    The score is 1 if all ranks match and 0 if no n-gram is known. Ties are broken by language name. Text that is
    null or has no letters gets `und` and a score of 0, as does all text if `profiles` has no languages. Rows are
    scored independently, so duplicate rows are preserved.
    """
    return unwrap_row(
        _score_documents(docs, profiles, document_size),
        lang_pred=col("lang"),
        score=col("score"),
    )


def filter_by_language_score(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = MIN_SCORE,
    document_size: int = DOCUMENT_SIZE,
) -> DataFrame:
    """Keep documents that `predict_language` identifies with at least `min_score`, setting `lang` to the prediction."""
    accepted = _score_documents(docs, profiles, document_size).where(
        f"lang != '{UNDETERMINED}' AND score >= {min_score}"
    )
    return unwrap_row(accepted, lang=col("lang"))


def _score_documents(
    docs: DataFrame, profiles: Profiles, document_size: int
) -> DataFrame:
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    @arrow_udf("struct<lang string, score double>")
    def guess_language(texts: pa.Array) -> pa.Array:
        local_profiles = Profiles(*broadcast_profiles.value)
        predictions = []
        for text in texts:
            ngrams, counts = _count_ngrams([text.as_py()])
            predictions.append(
                local_profiles.nearest(
                    ngrams[np.argsort(-counts, kind="stable")[:document_size]]
                )
            )
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    # The `inline_outer` generator prevents a downstream filter from evaluating the UDF a second time.
    scored = wrap_row(docs).withColumn(
        "guess", guess_language(make_valid_utf8("row.text"))
    )
    return scored.selectExpr("row", "inline_outer(array(guess))")


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["lang"].to_pylist(), batch["text"])
    )
    for lang, group in groupby(rows, key=lambda row: row[0]):
        ngrams, counts = _count_ngrams(text.as_py() for _, text in group)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "uses": counts}
        )


def _count_ngrams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in `texts` in ascending order, along with their counts."""
    partial_counts, num_unmerged = [], 0
    for text in texts:
        for ngrams in _iter_ngrams(text or ""):
            partial_counts.append(np.unique(ngrams, return_counts=True))
            num_unmerged += len(partial_counts[-1][0])
            if num_unmerged > max(_CHARS_PER_CHUNK, len(partial_counts[0][0])):
                partial_counts = [_merge_counts(partial_counts)]
                num_unmerged = 0
    return (
        partial_counts[0] if len(partial_counts) == 1 else _merge_counts(partial_counts)
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = np.hstack([np.empty((2, 0), np.int64), *partial_counts])
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _iter_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-grams in bounded-size chunks from the lowercased words, joined and padded with single spaces."""
    if not (words := " ".join(_WORD_PATTERN.findall(text.lower()))):
        return
    padded = f" {words} "
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        code_points = np.frombuffer(
            padded[start : start + _CHARS_PER_CHUNK + 2].encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
        yield np.concatenate(
            [code_points[:_CHARS_PER_CHUNK], bigrams[:_CHARS_PER_CHUNK], trigrams]
        )
