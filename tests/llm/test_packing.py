"""Test token ids against the tokenizer, packing plans against piece-by-piece placement, and the packing round trip."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dryspell.llm import packing, queries, tokens
from dryspell.llm.tokens import Encoder
from tests.llm import made_up
from tests.support import assert_same_rows, read_input_rows, rows_of, runs

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "Z",
    "é",
    "数",
    "7",
    ".",
    "<",
]


def tokenizer_file(name: str = tokens.DEFAULT_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder(spark)


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that sequence ids and offsets are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_batched_encoding_matches_tokenizer(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 700)
    texts = [made_up.prose(size, size) for size in range(0, 200, 7)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_encode_unsplit_text(spark):
    path = tokenizer_file("word_bpe_49k.json")
    text = "It's  MADE up\n"
    [ids] = Encoder(spark, path).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 40), unique=True))
def test_plan_matches_worst_fit_decreasing(lengths):
    pack_lengths, expected = [], []
    for length in sorted(lengths, reverse=True):
        if min(pack_lengths, default=40) + length > 40:
            pack_lengths.append(0)
        shortest_index = pack_lengths.index(min(pack_lengths))
        expected.append((length, 1, shortest_index, pack_lengths[shortest_index]))
        pack_lengths[shortest_index] += length
    assert packing.plan_packs(Counter(lengths), 40) == expected


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 60), min_size=1))
def test_any_histogram_is_fully_packed_without_overlap(histogram):
    pieces = [
        {
            "length": run.length,
            "sequence_id": run.first_sequence + i,
            "offset": run.offset,
        }
        for run in packing.plan_packs(histogram, 24)
        for i in range(run.sequences)
    ]
    assert Counter(piece["length"] for piece in pieces) == histogram
    assert max(sequence_lengths(pieces)) <= 24


def test_plan_size_is_independent_of_counts_and_short_pieces_fill_packs():
    plan = packing.plan_packs({100: 10**12})
    assert len(plan) == 20 and {run.sequences for run in plan} == {10**12 // 20}
    with pytest.raises(ValueError):
        packing.plan_packs({2049: 1})


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, encoder, ids_of):
    docs_df = made_up.corpus(spark, made_up.EDGE_CASE_DOCUMENTS, clashing=True)
    packed_df = packing.pack_documents(docs_df, encoder, sequence_length=64)
    pieces = rows_of(packed_df)
    sequences = rows_of(
        packing.assemble_sequences(packed_df, 64, pad_id=300).sort("sequence_id")
    )
    assert [row["n_tokens"] for row in sequences] == sequence_lengths(pieces)
    padded = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    assert all(
        ids[row["n_tokens"] :] == [300] * (64 - row["n_tokens"])
        for ids, row in zip(padded, sequences)
    )
    assert Counter(
        (
            piece["doc_id"],
            piece["start"] + i,
            padded[piece["sequence_id"]][piece["offset"] + i],
        )
        for piece in pieces
        for i in range(piece["length"])
    ) == Counter(
        (row["doc_id"], *entry)
        for row in made_up.EDGE_CASE_DOCUMENTS
        for entry in enumerate([*ids_of(row["text"]), 1])
    )


@runs(queries.packed_pieces, "sf0.01")
def test_sample_corpus_packing_has_low_padding_and_is_independent_of_partitioning(
    spark, result, folder, ids_of
):
    token_ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 1]
        for row in read_input_rows("documents", folder)
    }
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "length": len(piece),
            "ids_crc32": zlib.crc32(piece),
            "doc_tokens": len(ids),
        }
        for doc_id, ids in token_ids_by_doc.items()
        for start in range(0, len(ids), 2048)
        for piece in [np.array(ids[start : start + 2048], "<u4")]
    ]
    assert_same_rows(result.drop_columns(["sequence_id", "offset"]), expected)
    token_counts = sequence_lengths(result.to_pylist())
    assert max(token_counts) <= 2048 and np.mean(token_counts) >= 0.99 * 2048
    assert_same_rows(
        packing.place_pieces(spark.createDataFrame(result).repartition(5)), result
    )
