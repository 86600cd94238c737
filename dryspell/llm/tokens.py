"""Tokenize full texts using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_BYTES_AT_ONCE = 12 * 2**20
_WORDS_PER_CALL = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """A tokenizer broadcast to the executors. Defaults to `byte_bpe_50k.json` in TOKENIZER_DIR.

    Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`. Byte-level BPE never merges across
    the space before a word, so with those tokenizers each distinct word in a batch is encoded only once.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, _build_word_tables(tokenizer))
        )

    @staticmethod
    def readable(text: Column) -> Column:
        """Sanitize text for `encode`: convert nulls to empty strings and replace invalid UTF-8."""
        return make_valid_utf8(coalesce(text, lit("")))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Call inside Spark tasks, on texts sanitized by `readable`."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, word_tables = self._shared.value
        if not word_tables:
            yield from (
                _encode_to_flat_ids(tokenizer, [text.as_py()]) for text in texts
            )
            return
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // _BYTES_AT_ONCE)) + 1
        for start, stop in zip([0, *split_indices], [*split_indices, len(texts)]):
            yield from _encode_by_word(
                tokenizer, texts[start:stop].cast(pa.string()), *word_tables
            )

    def count(self, text: Column) -> Column:
        """Return the token count of a text, or 0 if it is null."""

        @arrow_udf("bigint")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(list(map(len, self.encode(texts))), pa.int64())

        return count_tokens(self.readable(text))


def _build_word_tables(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray] | None:
    """Return token byte lengths and a mask of word-start bytes, or None if per-word encoding is unsupported."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens.values()
        )
    ):
        return None
    token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    token_sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    can_start_word = np.arange(256) > ord(" ")
    can_start_word[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens.values()),
        ]
    ] = False
    return token_sizes, can_start_word


def _encode_by_word(
    tokenizer: Tokenizer,
    texts: pa.Array,
    token_sizes: np.ndarray,
    can_start_word: np.ndarray,
) -> Iterator[np.ndarray]:
    text_offsets, data = _get_offsets_and_data(texts)
    is_boundary = _word_start_mask(text_offsets, data, can_start_word)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = _cut(pa.string(), word_offsets, data).dictionary_encode()
    encoded_words = _encode_words(
        tokenizer, words.dictionary, token_sizes, can_start_word
    )
    text_starts = np.searchsorted(word_offsets, text_offsets)
    word_indices = words.indices
    for start, stop in zip(text_starts, text_starts[1:]):
        yield _get_offsets_and_data(encoded_words.take(word_indices[start:stop]))[
            1
        ].view(ID_TYPE)


def _encode_words(
    tokenizer: Tokenizer,
    words: pa.Array,
    token_sizes: np.ndarray,
    can_start_word: np.ndarray,
) -> pa.Array:
    """Return each word's token ids as bytes. Words are concatenated for encoding, then split using token sizes."""
    offsets, data = _get_offsets_and_data(words)
    continues_chunk = _word_start_mask(offsets, data, can_start_word)[offsets]
    continues_chunk[::_WORDS_PER_CALL] = False
    chunks = _cut(pa.string(), offsets[~continues_chunk], data).to_pylist()
    ids = np.concatenate(
        [
            np.empty(0, ID_TYPE),
            *(
                _encode_to_flat_ids(tokenizer, list(batch))
                for batch in batched(chunks, 32)
            ),
        ]
    )
    id_offsets = np.searchsorted(np.cumsum(token_sizes[ids]), offsets, "right")
    return _cut(pa.binary(), (id_offsets * ID_TYPE.itemsize).astype(np.int32), ids)


def _encode_to_flat_ids(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )


def _word_start_mask(
    bounds: np.ndarray, data: np.ndarray, can_start_word: np.ndarray
) -> np.ndarray:
    """Mark each space that precedes a word in the same value. The mask has an extra entry for the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & can_start_word[data[1:]]
    is_word_start[bounds[1:] - 1] = False
    return is_word_start


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets, including the end offset, and the bytes of a string or binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _cut(kind: pa.DataType, bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
