"""Exact deduplication of long substrings, using a suffix array partitioned by content.

A window is the first `min_length` bytes of a suffix. Its anchor (minimizer) is the minimum hash of its shorter
substrings. Equal windows have equal anchors, so partitioning by anchor keeps matching suffixes in the same shard.
Consecutive windows usually share an anchor and are shuffled as one text segment. Each shard sorts its suffixes
with the difference-cover algorithm and compares adjacent prefixes. Hashes are used only for partitioning; matches
are determined by comparing bytes.

A segment whose anchor occurs only once in the corpus cannot match, so its bytes are never fetched. Segments whose
anchor is too frequent for one shard are deduplicated by content and repartitioned by progressively longer anchors,
up to the whole window.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dryspell.llm.rows import (
    join_annotations,
    concat_binary_sql,
    document_key,
    materialize,
    unwrap_row,
    wrap_row,
)
from dryspell.llm.suffix_arrays import find_repeated_windows
from dryspell.operators.keyed import join_summary

MIN_LENGTH = 400
SHARD_BYTES = 2**17
MAX_ANCHOR_OCCURRENCES = 1024

_WINDOWS_PER_BATCH = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def drop_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    max_sharers: int = MAX_ANCHOR_OCCURRENCES,
) -> DataFrame:
    """Add each text's `removed` spans, as sorted `start` and `stop` UTF-8 byte offsets, and its `kept_bytes`.

    A byte is removed if it is in a window of `min_length` bytes that also occurs elsewhere in the input, including
    in the same text. All occurrences are removed, so no tiebreaker is needed and no copy of a duplicate row is
    exempt. Matches never cross document boundaries, and adjacent spans are merged. A null text is treated as
    empty. A span boundary may fall inside a multi-byte character.

    `shard_bytes` is the target shard size, and an anchor shared by more than `max_sharers` segments is split.
    Neither affects the result.
    """
    keyed_df = wrap_row(docs, key=document_key())
    bytes_sql = "CAST(coalesce(row.text, '') AS BINARY)"
    texts_df = keyed_df.selectExpr("key", "0 AS origin", f"{bytes_sql} AS bytes").where(
        f"length(bytes) >= {min_length}"
    )
    spans_df = materialize(
        _merge_spans(
            _find_repeated_spans(texts_df, min_length, shard_bytes, max_sharers)
        )
    )

    annotated_df = join_annotations(keyed_df, spans_df, ["key"], "left").selectExpr(
        "row",
        f"{bytes_sql} AS bytes",
        "coalesce(spans, CAST(array() AS ARRAY<STRUCT<start INT, stop INT>>)) AS spans",
    )
    gaps_sql = """zip_with(array_prepend(spans.stop, 0), array_append(spans.start, length(bytes)),
        (start, stop) -> substring(bytes, start + 1, stop - start))"""
    return unwrap_row(
        annotated_df, removed=col("spans"), kept_bytes=expr(concat_binary_sql(gaps_sql))
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_length: int, shard_bytes: int, max_sharers: int
) -> DataFrame:
    """Return `key`, `start` and `stop` for each run of repeated windows. `origin` is the document offset of `bytes`."""
    search_dfs = []
    total_bytes = 0
    duplicate_span_dfs = []
    for anchor_length in sorted(
        {math.ceil(min_length / 3), min_length - math.isqrt(min_length) + 1, min_length}
    ):
        segments_df = _find_candidate_segments(texts_df, min_length, anchor_length)
        is_skewed = col("sharers") > max_sharers
        unskewed_bytes, max_anchor_count = segments_df.agg(
            F.sum(when(~is_skewed, col("size"))), F.max("sharers")
        ).first()
        search_dfs.append(segments_df.where(~is_skewed))
        total_bytes += unskewed_bytes or 0
        if (max_anchor_count or 0) <= max_sharers:
            break

        skewed_df = segments_df.where(is_skewed)
        distinct_df = skewed_df.groupBy("bytes").agg(
            expr("count(*) AS copies"), expr("min((key, origin)) AS first")
        )
        distinct_df = materialize(distinct_df)
        duplicates_df = skewed_df.join(
            distinct_df.where("copies > 1"), "bytes", "left_semi"
        )
        duplicate_span_dfs.append(
            duplicates_df.selectExpr("key", "origin AS start", "origin + size AS stop")
        )
        texts_df = distinct_df.select("first.key", "first.origin", "bytes")
    matches_df = _search_segments(
        reduce(DataFrame.union, search_dfs),
        min_length,
        shards=total_bytes // shard_bytes + 1,
    )
    return reduce(DataFrame.union, duplicate_span_dfs, materialize(matches_df))


def _find_candidate_segments(
    texts_df: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with its occurrence count in `sharers`."""
    split_batches = partial(
        _split_into_segments, min_length=min_length, anchor_length=anchor_length
    )
    schema = f"key {dict(texts_df.dtypes)['key']}, origin int, start int, size int, anchor bigint, weight int"
    segments_df = materialize(texts_df.mapInArrow(split_batches, schema))
    anchor_counts_df = (
        segments_df.groupBy("anchor")
        .agg(F.sum("weight").alias("sharers"))
        .where("sharers > 1")
    )
    candidates_df = join_summary(segments_df, anchor_counts_df, ["anchor"])
    candidates_by_text_df = candidates_df.groupBy("key", "origin").agg(
        expr("sort_array(collect_set((start, size, anchor, sharers))) AS wanted")
    )
    joined_df = join_annotations(
        texts_df, candidates_by_text_df.hint("rebalance"), ["key", "origin"]
    ).selectExpr("*", "inline(wanted)")
    return materialize(
        joined_df.selectExpr(
            "key",
            "origin + start AS origin",
            "substring(bytes, start + 1, size) AS bytes",
            "size",
            "anchor",
            "sharers",
        )
    )


def _search_segments(segments_df: DataFrame, min_length: int, shards: int) -> DataFrame:
    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, min_length)

    sharded_df = segments_df.selectExpr(
        "key", "origin", "bytes", f"pmod(xxhash64(anchor), {shards}) AS shard"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        search, f"key {dict(sharded_df.dtypes)['key']}, start int, stop int"
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per document with its `spans`."""
    window_spec = "PARTITION BY key ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans_df.distinct()
        .selectExpr("*", f"IF(start <= {prev_max_stop}, NULL, start) AS opening")
        .selectExpr("key", f"max(opening) OVER ({window_spec}) AS start", "stop")
        .groupBy("key", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(expr("sort_array(collect_list((start, stop))) AS spans"))
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        row_indices, chunks = [], []
        for row_index, value in enumerate(batch["bytes"]):
            text = np.frombuffer(value.as_buffer(), np.uint8)
            for offset in range(0, len(text) - min_length + 1, _WINDOWS_PER_BATCH):
                starts, *rest = _cut(
                    text[offset : offset + _WINDOWS_PER_BATCH + min_length - 1],
                    min_length,
                    anchor_length,
                )
                row_indices.append(np.full(len(starts), row_index))
                chunks.append((starts + offset, *rest))
        starts, sizes, anchors, weights = map(np.concatenate, zip(*chunks))
        source_rows = batch.select(["key", "origin"]).take(np.concatenate(row_indices))
        columns = [
            starts.astype(np.int32),
            sizes.astype(np.int32),
            anchors,
            weights.astype(np.int32),
        ]
        yield pa.record_batch(
            [*source_rows.columns, *columns],
            ["key", "origin", "start", "size", "anchor", "weight"],
        )


def _cut(
    text: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, size, anchor and weight. A segment that may repeat internally has weight 2."""
    hashes_per_window = min_length - anchor_length + 1
    hashes = text.astype(np.uint64)
    for shift in _doubling_shifts(anchor_length):
        mixed = hashes[:-shift] * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(2 * shift + 1) + hashes[
            shift:
        ]
    anchors = hashes = (hashes * _HASH_MULTIPLIER).view(np.int64)
    for shift in _doubling_shifts(hashes_per_window):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])

    is_same_anchor = anchors[1:] == anchors[:-1]
    starts = np.flatnonzero(np.append(True, ~is_same_anchor))
    # If the anchor is unchanged after its substring slides out of the window, the text is periodic there.
    is_periodic = np.append(
        is_same_anchor & (hashes[: len(is_same_anchor)] == anchors[:-1]), False
    )
    if is_periodic.any():
        run_offsets = np.arange(len(anchors)) - np.repeat(
            starts, np.diff(starts, append=len(anchors))
        )
        starts = np.flatnonzero(run_offsets % hashes_per_window == 0)
    sizes = np.diff(starts, append=len(anchors)) + min_length - 1
    return (
        starts,
        sizes,
        anchors[starts],
        1 + np.logical_or.reduceat(is_periodic, starts),
    )


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one value to `width` values by repeated doubling."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _search_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Find the repeated spans in one shard.

    At most two copies of a segment are indexed, which is enough to find every repeat. All copies reuse the spans
    found for the first.
    """
    segments = shard["bytes"].combine_chunks().dictionary_encode()
    segment_ids = segments.indices.to_numpy()
    distinct_segments = segments.dictionary.to_pylist()
    indexed_segments = distinct_segments + [
        distinct_segments[i] for i in np.flatnonzero(np.bincount(segment_ids) > 1)
    ]
    sizes = np.array([len(segment) for segment in indexed_segments])
    stops = np.cumsum(sizes)
    has_window = np.repeat(stops, sizes) - np.arange(stops[-1]) >= min_length
    positions = np.flatnonzero(
        find_repeated_windows(b"".join(indexed_segments), has_window, min_length)
    )

    match_segment_ids = np.searchsorted(stops, positions, "right")
    run_starts = np.flatnonzero(np.diff(positions + match_segment_ids, prepend=-2) > 1)
    span_offsets = (positions - (stops - sizes)[match_segment_ids])[run_starts]
    span_lengths = np.diff(run_starts, append=len(positions)) + min_length - 1

    bounds = np.searchsorted(
        match_segment_ids[run_starts], np.arange(len(distinct_segments) + 1)
    )
    span_counts = np.diff(bounds)[segment_ids]
    row_indices = np.repeat(np.arange(len(shard)), span_counts)
    span_indices = (
        np.arange(len(row_indices))
        + (bounds[segment_ids] - np.cumsum(span_counts) + span_counts)[row_indices]
    )
    start = (
        shard["origin"].to_numpy()[row_indices] + span_offsets[span_indices]
    ).astype(np.int32)
    return pa.table(
        {
            "key": shard["key"].take(row_indices),
            "start": start,
            "stop": start + span_lengths[span_indices].astype(np.int32),
        }
    )
