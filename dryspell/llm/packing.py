"""Sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan uses only the histogram of piece lengths, so its size depends on the sequence length rather than
the corpus size. Each piece is then assigned a position based on its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from dryspell.llm.ranking import assign_to_runs
from dryspell.llm.rows import concat_binary_sql, materialize, unwrap_row, wrap_row
from dryspell.llm.tokens import ID_TYPE, Encoder

SEQUENCE_LENGTH = 2048
END_ID = 1

_PIECES_PER_BATCH = 1024


class Placement(NamedTuple):
    """An assignment of one piece of `length` tokens to `offset` in each of `sequences` consecutive sequences."""

    length: int
    sequences: int
    first_sequence: int
    offset: int


class _PackingPattern(NamedTuple):
    """A run of consecutive sequences that currently contain the same piece lengths."""

    filled: int
    first_sequence: int
    sequences: int


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign the pieces to sequences with `place_pieces`."""
    return place_pieces(
        split_into_pieces(docs, encoder, sequence_length, end_id), sequence_length
    )


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the token ids into full-length pieces and a remainder.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit values). Null or empty
    text produces only `end_id`. All rows are processed, including duplicates and rows with a null id.
    """
    texts = docs.select("doc_id", encoder.readable(col("text")).alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(
        partial(_cut, encoder=encoder, sequence_length=sequence_length, end_id=end_id),
        schema,
    )


def place_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `doc_id`, a `start` and a `length` of at most `sequence_length`.

    Sequences are numbered consecutively from 0 and filled contiguously from offset 0. Pieces of equal length are
    ranked by a hash of `doc_id` and `start`, so the result is independent of the input partitioning.
    """
    wrapped_pieces = materialize(
        wrap_row(
            pieces,
            length=col("length").cast("bigint"),
            draw=xxhash64("doc_id", "start"),
        )
    )
    histogram = dict(
        wrapped_pieces.groupBy("length")
        .count()
        .orderBy("length")
        .take(sequence_length + 1)
    )
    assigned = assign_to_runs(
        wrapped_pieces,
        plan_packs(histogram, sequence_length),
        Placement._fields,
        ["row.doc_id", "row.start"],
    )
    return unwrap_row(
        assigned, sequence_id=col("first_sequence") + col("step"), offset=col("offset")
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed pieces into one row per sequence, with padded `ids`, `n_tokens` and the piece `offsets`."""
    sequences = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
        F.sum("length").alias("n_tokens"),
    )
    rpad_args = f"{sequence_length * ID_TYPE.itemsize}, X'{np.array(pad_id, ID_TYPE).tobytes().hex()}'"
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({concat_binary_sql('parts.ids')}, {rpad_args}) AS ids",
        "n_tokens",
        "parts.offset AS offsets",
    )


def plan_packs(
    histogram: Mapping[int, int], sequence_length: int = SEQUENCE_LENGTH
) -> list[Placement]:
    """Assign piece lengths in descending order to the least-filled sequences, or to new sequences if they do not fit.

    Each length allocates only as many new sequences as it needs, so a very frequent short length is packed densely.
    """
    if not all(length and 0 < length <= sequence_length for length in histogram):
        raise ValueError(f"Pieces must have 1 to {sequence_length} tokens.")
    placements, patterns, next_sequence = [], [], 0
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            if patterns and patterns[0].filled + length <= sequence_length:
                offset, first_sequence, num_sequences = heapq.heappop(patterns)
            else:
                offset = 0
                first_sequence = next_sequence
                num_sequences = max(1, num_remaining // (sequence_length // length))
                next_sequence += num_sequences
            num_assigned = min(num_remaining, num_sequences)
            placements.append(Placement(length, num_assigned, first_sequence, offset))
            heapq.heappush(
                patterns, _PackingPattern(offset + length, first_sequence, num_assigned)
            )
            if num_assigned < num_sequences:
                heapq.heappush(
                    patterns,
                    _PackingPattern(
                        offset,
                        first_sequence + num_assigned,
                        num_sequences - num_assigned,
                    ),
                )
            num_remaining -= num_assigned
    return placements


def _cut(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    sequence_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        tokenized_docs = (
            np.concatenate([token_ids, end_token])
            for token_ids in encoder.encode(batch["text"])
        )
        pieces = (
            (
                row_index,
                start,
                len(token_ids),
                token_ids[start : start + sequence_length],
            )
            for row_index, token_ids in enumerate(tokenized_docs)
            for start in range(0, len(token_ids), sequence_length)
        )
        for piece_batch in batched(pieces, _PIECES_PER_BATCH):
            row_indices, starts, doc_lengths, token_ids = zip(*piece_batch)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(list(row_indices)),
                    "start": starts,
                    "length": [len(piece) for piece in token_ids],
                    "doc_tokens": doc_lengths,
                    "ids": [piece.tobytes() for piece in token_ids],
                }
            )
