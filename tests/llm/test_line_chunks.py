"""Test line chunking and deduplication against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from dryspell.llm import line_chunks, queries
from tests.llm import made_up
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_input_rows,
    rows_of,
    runs,
)

BLOCK = made_up.lines("block", 30)


def chunks(text: str, min_lines: int = 2) -> list[str]:
    lines = text.split("\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
    return [
        "\n".join(lines[first : last + 1])
        for first, last in zip(non_blank_indices, non_blank_indices[min_lines - 1 :])
    ]


def drop_lines(text: str, chunk_positions: set[int]) -> str:
    remaining_lines, n_non_blank = [], 0
    for line in text.split("\n"):
        n_non_blank += bool(line.encode().strip())
        position = max(n_non_blank - 1, 0)
        if not chunk_positions & {position - 1, position}:
            remaining_lines.append(line)
    return "\n".join(remaining_lines)


def expected_deduplicated_rows(rows: list[dict]) -> list[dict]:
    first_occurrences, results = {}, []
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0)
    ):
        dup_positions = set()
        for position, chunk in enumerate(chunks(row["text"] or "")):
            first_row, first_position = first_occurrences.setdefault(
                chunk, (row, position)
            )
            if first_row != row or position > first_position + 1:
                dup_positions.add(position)
        results.append(
            row
            | {
                "text": row["text"] and drop_lines(row["text"], dup_positions),
                "n_removed_chunks": len(dup_positions),
            }
        )
    return results


def deduplicate_texts(spark, texts: list[str], **options) -> list[str]:
    result_df = line_chunks.drop_repeated_chunks(
        made_up.corpus(spark, made_up.make_documents(texts)), **options
    )
    return [row["text"] for row in rows_of(result_df.sort("doc_id"))]


@runs(queries.line_deduplicated, "sf0.01")
def test_deduplication_matches_reference_on_sample_corpus(result, folder):
    expected = [
        row | {"n_chars": len(row["text"])}
        for row in expected_deduplicated_rows(read_input_rows("documents", folder))
    ]
    assert any(row["n_removed_chunks"] and row["text"] for row in expected)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_chunks_are_sliding_windows_over_non_blank_lines(spark, min_lines):
    docs_df = made_up.corpus(
        spark,
        [
            *made_up.EDGE_CASE_DOCUMENTS,
            *made_up.make_documents(["same\n" * 40, "\n".join(BLOCK)]),
        ],
    )
    for row in rows_of(
        docs_df.withColumn("chunks", line_chunks.chunks(col("text"), min_lines))
    ):
        assert row["chunks"] == (
            None if row["text"] is None else chunks(row["text"], min_lines)
        )


def test_deduplication_matches_reference_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(3)
    texts = [
        "\n".join(rng.choices(["a", "b", "b ", "é\r", "", " "], k=rng.randrange(14)))
        for _ in range(200)
    ]
    rows = [
        *made_up.EDGE_CASE_DOCUMENTS,
        *made_up.make_documents(texts),
        made_up.make_document(None, texts[5]),
    ]
    result_df = line_chunks.drop_repeated_chunks(
        made_up.corpus(spark, rows, clashing=True)
    )
    made_up.assert_columns_preserved(rows_of(result_df))
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_chunks"),
        expected_deduplicated_rows(rows),
    )
    assert "Python" not in get_executed_plan(result_df)


def test_removes_duplicate_block_at_any_offset_and_keeps_unique_lines(spark):
    unique_lines = [made_up.lines(offset, offset + 3) for offset in range(12)]
    texts = ["\n".join([*lines[:-3], *BLOCK, *lines[-3:]]) for lines in unique_lines]
    result_df = line_chunks.drop_repeated_chunks(
        made_up.corpus(spark, made_up.make_documents([*texts, texts[4]]))
    )
    first, *shifted, duplicate = (
        row["text"] for row in rows_of(result_df.sort("doc_id"))
    )
    assert (first, duplicate) == (texts[0], "")
    line_counts = Counter(line for text in shifted for line in text.split("\n"))
    assert all(
        line_counts[line] == 1 for lines in unique_lines[1:] for line in lines
    ) and not any(map(line_counts.get, BLOCK))


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_entire_blocks_of_at_least_min_lines_regardless_of_context(
    spark, min_lines
):
    texts, expected = [], []
    for case in range(50):
        block, (a, b, c, d) = made_up.lines(
            ("shared", case), case % 10 + 1
        ), made_up.lines(("own", case), 4)
        first = "\n".join([a, *block, b])
        second = "\n".join([c, *block, d])
        texts += [first, second]
        expected += [first, second if len(block) < min_lines else f"{c}\n{d}"]
    assert deduplicate_texts(spark, texts, min_lines=min_lines) == expected


def test_consecutive_repeated_lines_collapse_to_first_chunk(spark):
    texts = [
        "a\n" + "same\n" * 100 + "b",
        "c\n" + "same\n" * 7 + "d",
        "tick\ntock\n" * 50 + "e",
    ]
    assert deduplicate_texts(spark, texts) == [
        "a\nsame\nsame\nb",
        "c\nd",
        "tick\ntock\ne",
    ]


@pytest.mark.parametrize("gap", ["\n\n", "\n \t\n\r\n"])
def test_removes_duplicate_paragraphs_separated_by_blank_lines(spark, gap):
    text = gap.join(["", *BLOCK, ""])
    partial_duplicate = gap.join(["", "before", *BLOCK[7:9], "after", ""])
    assert deduplicate_texts(spark, [text, text, partial_duplicate, gap]) == [
        text,
        "",
        gap.join(["", "before", "after", ""]),
        gap,
    ]


def test_candidates_differing_by_one_byte_are_not_duplicates(spark):
    rows = [(1, 0, "a\nb"), (2, 0, "a\nB"), (3, 5, "a\nB")]
    candidates_df = spark.createDataFrame(rows, "key int, place int, chunk string")
    assert line_chunks._find_duplicate_positions(candidates_df).collect() == [(3, [5])]
