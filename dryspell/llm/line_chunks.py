"""Deduplication of repeated blocks of lines using only built-in SQL functions.

Chunks are overlapping sliding windows that start at each non-blank line. Any repeated block at least one chunk long
is therefore fully covered by duplicate chunks, regardless of the surrounding text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from dryspell.llm.rows import (
    join_annotations,
    document_key,
    materialize,
    unwrap_row,
    wrap_row,
)
from dryspell.operators.keyed import join_summary

MIN_LINES = 2


def chunks(text: Column, min_lines: int = MIN_LINES) -> Column:
    """Return each window of `min_lines` non-blank lines in order, including interior blank lines, or null for null text."""

    def build_chunks(lines: Column, nonblank_indices: Column) -> Column:
        num_chunks = greatest(size(nonblank_indices) - min_lines + 1, lit(0))
        starts = F.slice(nonblank_indices, 1, num_chunks)
        ends = F.slice(nonblank_indices, min_lines, num_chunks)
        return zip_with(starts, ends, lambda start, end: _join_lines(lines, start, end))

    return _with_lines(text, build_chunks)


def drop_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove chunks from `text` that are byte-identical to an earlier chunk, and count them in `n_removed_chunks`.

    A chunk is earlier if its document has a lower id (nulls first), or if it precedes the duplicate in the same
    document without overlapping it. A long run of identical lines is therefore reduced to its first chunk. Blank lines
    are kept or removed with the preceding non-blank line, and leading blank lines with the first non-blank line.

    No rows are dropped: null text stays null, and text with all lines removed becomes empty. Duplicate rows are
    treated as one document, so they get the same result and are not deduplicated against each other.

    Candidate duplicates are identified by hash, and only those chunks are fetched and compared. Each task shuffles
    one row per chunk, regardless of how many documents contain it.
    """
    text = col("row.text")
    keyed_docs = wrap_row(docs, key=document_key())
    duplicate_positions = materialize(
        _find_duplicate_positions(
            _find_candidate_chunks(keyed_docs, chunks(text, min_lines)), min_lines
        )
    )
    return unwrap_row(
        join_annotations(keyed_docs, duplicate_positions, ["key"], "left"),
        text=when(col("places").isNull(), text).otherwise(
            _remove_chunks(text, col("places"), min_lines)
        ),
        n_removed_chunks=coalesce(array_size("places"), lit(0)),
    )


def _find_candidate_chunks(keyed_docs: DataFrame, chunks_col: Column) -> DataFrame:
    """Return the `key`, position (`place`) and `chunk` for each chunk whose hash occurs more than once."""
    exploded = keyed_docs.select("key", posexplode(chunks_col).alias("place", "chunk"))
    hashed = materialize(exploded.selectExpr("key", "place", "xxhash64(chunk) AS hash"))
    candidates = join_summary(
        hashed, hashed.groupBy("hash").count().where("count > 1"), ["hash"], "left_semi"
    )
    candidate_positions = materialize(
        candidates.groupBy("key").agg(collect_set("place").alias("places"))
    )
    candidate_chunks = _bind_once(
        chunks_col,
        lambda doc_chunks: transform(
            "places", lambda pos: struct(pos, doc_chunks[pos])
        ),
    )
    return materialize(
        join_annotations(keyed_docs, candidate_positions, ["key"]).select(
            "key", inline(candidate_chunks).alias("place", "chunk")
        )
    )


def _find_duplicate_positions(
    candidates: DataFrame, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return, per document, the positions (`places`) of chunks that start after their first occurrence ends."""
    first_occurrences = candidates.groupBy("chunk").agg(
        F.min(struct("key", "place")).alias("first")
    )
    duplicates = join_summary(candidates, first_occurrences, ["chunk"]).where(
        f"key != first.key OR place >= first.place + {min_lines}"
    )
    return duplicates.groupBy("key").agg(collect_set("place").alias("places"))


def _remove_chunks(text: Column, positions: Column, min_lines: int) -> Column:
    """Remove the lines covered by the chunks at `positions` from `text`."""
    removed_positions = flatten(
        transform(positions, lambda pos: sequence(pos, pos + min_lines - 1))
    )

    def rebuild_text(lines: Column, nonblank_indices: Column) -> Column:
        def get_line_with_blanks(pos: Column) -> Column:
            next_index = coalesce(get(nonblank_indices, pos + 1), size(lines))
            return _join_lines(
                lines,
                when(pos == 0, 0).otherwise(nonblank_indices[pos]),
                next_index - 1,
            )

        remaining_positions = array_except(
            sequence(lit(0), size(nonblank_indices) - 1), removed_positions
        )
        return array_join(transform(remaining_positions, get_line_with_blanks), "\n")

    return _with_lines(text, rebuild_text)


def _join_lines(lines: Column, start: Column, end: Column) -> Column:
    return array_join(transform(sequence(start, end), lambda i: lines[i]), "\n")


def _with_lines(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func` to the lines of `text` and the indices of its non-blank lines. Return null for null text."""

    def apply_with_indices(lines: Column) -> Column:
        nonblank_indices = F.filter(
            sequence(lit(0), size(lines) - 1), lambda i: lines[i].rlike(r"\S")
        )
        return _bind_once(nonblank_indices, lambda indices: func(lines, indices))

    return when(text.isNotNull(), _bind_once(split(text, "\n"), apply_with_indices))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of at every reference inside a lambda."""
    return transform(array(value), func)[0]
