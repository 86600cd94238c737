"""Test held-out accuracy of the compression-based toxicity classifier. Nonsense words stand in for insults."""

import random
import zlib
from statistics import fmean

import pytest

from dryspell.llm import queries, toxicity
from tests.llm import made_up
from tests.made_up import create_df
from tests.support import read_input_rows, rows_of, runs

INSULTS = ["grumblewick", "snarfle", "dunderplop", "blargus"]


def insulting(seed: object, words: int) -> str:
    rng = random.Random(str(seed))
    tokens = made_up.prose(seed, words).split()
    for index in rng.sample(range(words), max(2, words // 40)):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


TRAINING_DOCUMENTS = made_up.make_documents(
    [(made_up.prose if doc_id % 4 else insulting)(doc_id, 120) for doc_id in range(400)]
)
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]


def create_labels_df(spark, labels: list[tuple]):
    return create_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels],
        "doc_id bigint, toxic int",
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.Model:
    edge_case_labels = [
        (None, 1),
        (1, None),
        (4, 0),
        (8, 1),
        (9999, 1),
        (-1, 1),
        (-2, 0),
        (-9, 0),
        (-10, 0),
    ]
    return toxicity.fit(
        made_up.corpus(
            spark, TRAINING_DOCUMENTS + made_up.EDGE_CASE_DOCUMENTS, clashing=True
        ),
        create_labels_df(spark, LABELS + edge_case_labels),
    )


@runs(queries.toxicity_scores, "sf0.1")
def test_sample_corpus_held_out_accuracy(result, folder):
    labels = {row["doc_id"]: row["toxic"] for row in read_input_rows("labels", folder)}
    rows = result.to_pylist()
    assert len(rows) == len(read_input_rows("documents", folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    clean_rows, toxic_rows = (
        [row for row in rows if row["held_out"] and labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert fmean(row["predicted"] for row in toxic_rows) >= 0.8
    assert fmean(row["predicted"] for row in clean_rows) <= 0.02
    assert (
        fmean(
            toxic_row["score"] > clean_row["score"]
            for toxic_row in toxic_rows
            for clean_row in clean_rows
        )
        >= 0.95
    )


def test_classifies_unseen_texts_regardless_of_case_and_length(spark, model):
    text_generators = (made_up.prose, insulting)
    texts = [
        generate((generate.__name__, num_words), num_words)
        for num_words in range(40, 2000, 40)
        for generate in text_generators
    ]
    texts[-1] = texts[-1].upper()
    scored_rows = rows_of(
        toxicity.score(made_up.corpus(spark, made_up.make_documents(texts)), model)
    )
    assert fmean(row["predicted"] == row["doc_id"] % 2 for row in scored_rows) >= 0.97


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_text = made_up.prose("long", 30_000)
    rows = made_up.make_documents(
        [
            long_text,
            f"{long_text} {' '.join(insulting(seed, 12) for seed in range(20))}",
        ]
    )
    scored_df = toxicity.score(made_up.corpus(spark, rows), model).sort("doc_id")
    assert [row["predicted"] for row in rows_of(scored_df)] == [0, 1]


def test_scores_edge_cases_and_preserves_columns(spark, model):
    scored_rows = rows_of(
        toxicity.score(
            made_up.corpus(spark, made_up.EDGE_CASE_DOCUMENTS, clashing=True), model
        )
    )
    made_up.assert_columns_preserved(scored_rows, "score")
    assert len(scored_rows) == len(made_up.EDGE_CASE_DOCUMENTS) and all(
        0 <= row["score"] < 0.5 for row in scored_rows
    )
    assert {row["score"] for row in scored_rows if not (row["text"] or "").strip()} == {
        0
    }


def test_score_falls_back_to_class_prior_without_toxic_examples(spark):
    docs_df = made_up.corpus(spark, TRAINING_DOCUMENTS[:9])
    scored_df = toxicity.score(
        docs_df,
        toxicity.fit(
            docs_df, create_labels_df(spark, [(doc_id, 0) for doc_id in range(8)])
        ),
    )
    assert [row["score"] for row in rows_of(scored_df)] == pytest.approx([0.05] * 9)


@pytest.mark.parametrize(("documents", "max_bytes"), [(7, 10**9), (10**6, 5000)])
def test_sample_respects_document_and_byte_limits(spark, documents, max_bytes):
    labels_df = create_labels_df(spark, LABELS).selectExpr(
        "doc_id", "toxic = 1 AS toxic"
    )
    sample = toxicity._sample_documents(
        made_up.corpus(spark, TRAINING_DOCUMENTS), labels_df, documents, max_bytes
    )
    for is_toxic in (True, False):
        texts = [text for text, label in sample if label == is_toxic]
        assert 0 < len(texts) <= documents and sum(map(len, texts)) <= max_bytes
