"""Test suffix arrays against naive sorting, and removed spans against brute-force window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dryspell.llm import queries, substrings, suffix_arrays
from tests.llm import by_hand, made_up
from tests.support import assert_same_rows, read_input_rows, rows_of, runs

TEXTS = st.one_of(
    st.binary(max_size=40), st.lists(st.integers(0, 1), max_size=90).map(bytes)
)


def assert_matches_reference(
    spark, rows: list[dict], min_length: int, **kwargs: int
) -> None:
    docs_df = made_up.corpus(spark, rows, clashing=True)
    actual = rows_of(substrings.drop_repeated_substrings(docs_df, min_length, **kwargs))
    made_up.assert_columns_preserved(actual)
    expected = by_hand.remove_duplicate_spans([row["text"] for row in rows], min_length)
    assert Counter(
        (
            row["doc_id"],
            *((span["start"], span["stop"]) for span in row["removed"]),
            row["kept_bytes"],
        )
        for row in actual
    ) == Counter(
        (row["doc_id"], *spans, kept_bytes)
        for row, (spans, kept_bytes) in zip(rows, expected)
    )


@given(TEXTS)
def test_suffixes_are_sorted(text):
    suffix_array = suffix_arrays.build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(st.lists(st.sampled_from([0, 5, 2**40, 2**41]), max_size=40))
def test_suffixes_are_sorted_when_packed_triples_would_overflow(symbols):
    suffix_array = suffix_arrays.build_suffix_array(np.array(symbols, np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(TEXTS.filter(lambda text: len(text) >= 9), st.integers(1, 9))
def test_segments_cover_each_window_once_and_duplicate_windows_share_repeated_anchor(
    text, anchor_length
):
    weights, anchors = Counter(), []
    for start, size, anchor, weight in zip(
        *substrings._cut(np.frombuffer(text, np.uint8), 9, anchor_length)
    ):
        assert start == len(anchors)
        anchors += [anchor] * (size - 8)
        weights[anchor] += weight
    assert len(anchors) == len(text) - 8
    for start, anchor in enumerate(anchors):
        if (first_occurrence := text.find(text[start : start + 9])) < start:
            assert anchors[first_occurrence] == anchor and weights[anchor] > 1


@runs(queries.substring_removals, "sf0.001")
def test_sample_corpus_removals_match_reference(result, folder):
    rows = read_input_rows("documents", folder)
    for row, (spans, kept_bytes) in zip(
        rows, by_hand.remove_duplicate_spans([row["text"] for row in rows], 400)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        row |= {
            "n_bytes": size,
            "n_removed": size - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": digest,
        }
    assert any(row["n_removed"] for row in rows)
    assert_same_rows(result, rows)


def test_edge_cases_and_matches_at_min_length_boundary(spark):
    exact_match, short_match, split_text, repeated_text = (
        made_up.prose(seed, 200)[:400] for seed in range(4)
    )
    texts = [
        f"1{exact_match}2",
        f"3{exact_match}4",
        f"1{short_match[1:]}2",
        f"3{short_match[1:]}4",
        split_text[:200],
        split_text[200:],
        split_text,
    ]
    texts += [
        f"é{repeated_text}é|©{repeated_text}è",
        "y" * 400,
        "z" * 401,
        made_up.EDGE_CASE_DOCUMENTS[6]["text"][65_300:65_800],
    ]
    assert_matches_reference(
        spark, [*made_up.EDGE_CASE_DOCUMENTS, *made_up.make_documents(texts)], 400
    )


def test_frequent_passage_split_across_shards_matches_reference(spark):
    rng = random.Random(7)
    passage = made_up.prose("passage", 20)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        generate_noise()
        + passage[: rng.choice([20, 28, 29, 31, 70])]
        + generate_noise()
        for _ in range(300)
    ]
    assert_matches_reference(
        spark,
        made_up.make_documents([*texts, *[texts[0]] * 50, "ab" * 500]),
        30,
        shard_bytes=2000,
        max_sharers=4,
    )
