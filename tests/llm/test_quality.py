"""Test base metrics against brute force, and quality filtering against labels and synthetic low-quality text."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dryspell.llm import quality, queries
from tests.llm import by_hand, made_up
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_input_rows,
    rows_of,
    runs,
)

BASE_COLUMNS = ["doc_id", *by_hand.base_metrics("")]
CLEAN_DOCUMENTS = [
    made_up.make_document(doc_id, made_up.prose(doc_id, 60 + 7 * doc_id, lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 20)
]


def with_base_metrics(rows: list[dict]) -> list[dict]:
    return [row | by_hand.base_metrics(row["text"]) for row in rows]


@runs(queries.quality_verdicts, "sf0.01")
def test_sample_corpus_filtering_agrees_with_quality_labels(result, folder):
    assert_same_rows(
        result.select(BASE_COLUMNS),
        with_base_metrics(read_input_rows("documents", folder)),
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows("labels", folder)
    }
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())
    base_passed_rows = [row for row in result.to_pylist() if not row["base_failed"]]
    assert (
        fmean(row["kept"] for row in base_passed_rows if labels.get(row["doc_id"]) == 1)
        >= 0.98
    )
    assert (
        fmean(row["kept"] for row in base_passed_rows if labels.get(row["doc_id"]) == 0)
        <= 0.05
    )


def test_base_rules_on_edge_cases_and_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(60)]
    texts = ["a a a a", "a b c x a b c", "x\nx\n \n \nx\r\nx", "#*$%&|<>@"]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    texts += [
        " ".join(unique_words[:45] + unique_words[:num_repeated])
        for num_repeated in (15, 16)
    ]
    rows = [*made_up.EDGE_CASE_DOCUMENTS, *made_up.make_documents(texts)]
    assert_same_rows(
        quality.evaluate_quality(made_up.corpus(spark, rows, clashing=True)).select(
            BASE_COLUMNS
        ),
        with_base_metrics(rows),
    )


def test_each_histogram_rejects_outliers_unless_text_is_too_short(spark):
    references = quality.learn_references(made_up.corpus(spark, CLEAN_DOCUMENTS))
    german_text = made_up.prose("german", 300, "de")
    cases = {
        "shouting": (made_up.prose("loud", 70).upper(), "en", False),
        "symbols": (made_up.prose("menu", 70).replace(" ", "|| "), "en", False),
        "mislabelled": (german_text, "en", False),
        "mislabelled but short": (made_up.prose("brief", 70, "de"), "en", True),
        "unlabelled": (german_text, None, True),
        "unknown language": (german_text, "xx", True),
    }
    rows = [
        made_up.make_document(100 + i, text, lang)
        for i, (text, lang, _) in enumerate(cases.values())
    ]
    evaluated_rows = rows_of(
        quality.evaluate_quality(
            made_up.corpus(spark, CLEAN_DOCUMENTS + rows), references=references
        ).sort("doc_id")
    )
    assert [row["kept"] for row in evaluated_rows] == [True] * len(CLEAN_DOCUMENTS) + [
        expected_kept for *_, expected_kept in cases.values()
    ]
    assert [row["reference_lang"] for row in evaluated_rows[-3:]] == ["en", "de", "de"]


def test_duplicated_low_quality_documents_do_not_skew_reference(spark):
    low_quality_docs = made_up.make_documents(
        [made_up.prose("junk", 90).replace(" ", "### ")] * 100, first=100
    )
    filtered_df = quality.evaluate_quality(
        made_up.corpus(spark, CLEAN_DOCUMENTS + low_quality_docs)
    ).where("kept")
    assert sorted(row["doc_id"] for row in rows_of(filtered_df)) == list(
        range(len(CLEAN_DOCUMENTS))
    )


@pytest.mark.parametrize("others", [[0.5, 0.5, 0.0], [0.0, 0.0, 1.0], [0.1, 0.2, 0.7]])
def test_jensen_shannon_distance_is_sqrt_of_divergence_in_bits(spark, others):
    def entropy(probs: np.ndarray) -> float:
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    p, q = np.array([[0.5, 0.5, 0.0], others])
    [distance] = (
        spark.range(1)
        .select(quality.jensen_shannon_distance(lit(p.tolist()), lit(others)))
        .first()
    )
    assert distance**2 == pytest.approx(
        entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    )


def test_metrics_plan_tokenizes_once_without_python_udfs_or_shuffle(spark, tmp_path):
    made_up.corpus(spark, CLEAN_DOCUMENTS).write.parquet(f"{tmp_path}/docs")
    plan = get_executed_plan(
        quality._compute_metrics(
            spark.read.parquet(f"{tmp_path}/docs"), ["the"], quality.QualityRules()
        )
    )
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
