"""Zstandard dictionary pairs for compression-based binary text classification.

The built-in trainer selects frequent content, which is nearly identical in both classes, so its dictionaries
differ mostly by noise. Here each dictionary is instead built from the words typical of its class, and both share
the same background of common words, whose matches cancel out.

Texts are UTF-8 encoded, with a single space before and after each word.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

NUM_TYPICAL_WORDS = 2000
NUM_COMMON_WORDS = 2000
# Count both whole words and their byte prefixes (stems), which pools the inflected forms of rare words.
STEM_BYTES = (4, 7, 32)
# Minimum frequency ratio against the other class, and minimum G statistic, for a stem to be typical of a class.
MIN_RATIO = 6
MIN_EVIDENCE = 20

_MIN_MATCH = 6
# Consecutive windows overlap by this many bytes, so most words fit entirely within one window.
_OVERLAP = 12
# The compressor doesn't search for matches in the last few bytes of its input or the first few of a dictionary.
_PADDING = bytes(24)


class WordOccurrences:
    """Index of the distinct words in each sample text. Long words are truncated to the maximum stem length."""

    def __init__(self, texts: Sequence[bytes]):
        words = pa.array(
            (list(dict.fromkeys(text.split())) for text in texts),
            pa.list_(pa.binary()),
            size=len(texts),
        )
        encoded = pc.binary_slice(
            words.flatten(), 0, STEM_BYTES[-1]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._word_of_use = encoded.indices.to_numpy()
        self._text_of_use = pc.list_parent_indices(words).to_numpy()
        self._stems = [
            pc.binary_slice(self._words, 0, n).dictionary_encode().indices.to_numpy()
            for n in STEM_BYTES
        ]

    def train(self, mask_a: np.ndarray, mask_b: np.ndarray) -> tuple[bytes, bytes]:
        """Build one dictionary for the texts selected by `mask_a` and one for those selected by `mask_b`."""
        counts_a, counts_b = (
            np.bincount(
                self._word_of_use[mask[self._text_of_use]], minlength=len(self._words)
            )
            for mask in (mask_a, mask_b)
        )
        is_typical = [
            self._typical(counts_a, counts_b),
            self._typical(counts_b, counts_a),
        ]
        typical = [
            self._by_use(counts * mask)[:NUM_TYPICAL_WORDS]
            for counts, mask in zip((counts_a, counts_b), is_typical)
        ]
        neutral = self._by_use(
            (counts_a + counts_b)
            * (counts_a + counts_b > 2)
            * ~(is_typical[0] | is_typical[1])
        )
        background = dict.fromkeys(
            [
                *_find_overlapping_neutral_words(typical[0] + typical[1], neutral),
                *neutral[:NUM_COMMON_WORDS],
            ]
        )
        return tuple(
            b" ".join([_PADDING, *words, *background, _PADDING]) for words in typical
        )

    def _by_use(self, counts: np.ndarray) -> list[bytes]:
        word_ids = np.flatnonzero(counts)
        return self._words.take(
            word_ids[np.argsort(-counts[word_ids], kind="stable")]
        ).to_pylist()

    def _typical(
        self, class_counts: np.ndarray, other_counts: np.ndarray
    ) -> np.ndarray:
        is_typical = np.zeros(len(class_counts), bool)
        if not class_counts.any() or not other_counts.any():
            return is_typical
        prior_odds = class_counts.sum() / other_counts.sum()
        for stem_ids in self._stems:
            observed = np.array(
                [
                    np.bincount(stem_ids, class_counts),
                    np.bincount(stem_ids, other_counts),
                ]
            )
            expected = np.outer([prior_odds, 1], observed.sum(axis=0)) / (
                prior_odds + 1
            )
            log_ratio = np.log(
                np.divide(
                    observed, expected, out=np.ones_like(observed), where=observed > 0
                )
            )
            g_stat = 2 * (observed * log_ratio).sum(axis=0)
            is_typical |= (
                (g_stat >= MIN_EVIDENCE)
                & (observed[0] >= MIN_RATIO * prior_odds * observed[1])
            )[stem_ids]
        return is_typical & (class_counts >= MIN_RATIO / 2 * prior_odds * other_counts)


def make_window_gain_fn(
    dict_a: bytes, dict_b: bytes, window_bytes: int
) -> Callable[[bytes], np.ndarray]:
    """Return a function that computes the bytes saved per text window by compressing with `dict_a` over `dict_b`."""
    compress_a = _make_compressor(dict_a).compress
    compress_b = _make_compressor(dict_b).compress

    def compute_gains(text: bytes) -> np.ndarray:
        windows = (
            text[i : i + window_bytes + _OVERLAP] + _PADDING
            for i in range(0, len(text) - 1, window_bytes)
        )
        return np.fromiter(
            (len(compress_b(window)) - len(compress_a(window)) for window in windows),
            np.int32,
        )

    return compute_gains


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        window_log=20,
        hash_log=20,
        chain_log=20,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_overlapping_neutral_words(
    words: Sequence[bytes], neutral_words: Sequence[bytes]
) -> list[bytes]:
    """Find the first neutral word containing each substring of `words`, so those matches favour neither class."""
    joined = b" ".join([b"", *neutral_words, b""])
    matches = []
    for word in (b" %b " % word for word in words):
        for start in range(len(word)):
            for stop in range(start + _MIN_MATCH - 1, len(word) + 1):
                if (offset := joined.find(word[start:stop])) < 0:
                    break
                matches.append(
                    joined[
                        joined.rindex(b" ", 0, offset + 1)
                        + 1 : joined.index(b" ", offset + 1)
                    ]
                )
    return matches
