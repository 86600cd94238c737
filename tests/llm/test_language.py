"""Test rank-order language profiles against a reference implementation and check their held-out accuracy."""

import zlib
from collections import Counter
from statistics import fmean

import pytest
import regex

from dryspell.llm import language, queries
from tests.llm import made_up
from tests.support import read_input_rows, rows_of, runs

TRAINING_DOCUMENTS = [
    made_up.make_document(doc_id, made_up.prose(doc_id, 200, lang), lang)
    for doc_id, lang in enumerate(["en", "de", "fr"] * 6)
]


def top_ngrams(texts: set[str | None], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        if words := regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower()):
            padded = f" {' '.join(words)} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark) -> language.Profiles:
    return language.learn_profiles(made_up.corpus(spark, TRAINING_DOCUMENTS))


@runs(queries.language_predictions, "sf0.01")
def test_held_out_accuracy_on_sample_corpus(result, folder):
    languages = {
        row["doc_id"]: row["lang"] for row in read_input_rows("documents", folder)
    }
    rows = result.to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(languages)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        fmean(
            row["lang_pred"] == languages[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        >= 0.99
    )


def test_scores_match_out_of_place_distance_including_edge_cases(spark):
    rows = TRAINING_DOCUMENTS + made_up.EDGE_CASE_DOCUMENTS
    docs_df = made_up.corpus(spark, rows, clashing=True)
    predictions = rows_of(
        language.predict_language(
            docs_df, language.learn_profiles(docs_df, profile_size=400)
        )
    )
    made_up.assert_columns_preserved(predictions, "score")
    assert len(predictions) == len(rows)

    lang_profiles = {
        lang: top_ngrams({row["text"] for row in rows if row["lang"] == lang}, 400)
        for lang in made_up.SYLLABLES
    }
    for row in predictions:
        doc_profile = top_ngrams({row["text"]}, 300)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 400
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in lang_profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / (400 * len(doc_profile))))
            if doc_profile
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_filter_keeps_only_texts_matching_a_profile_and_ignores_input_labels(
    spark, profiles
):
    french = f"{made_up.prose('opening', 300)} {made_up.prose('the rest', 3000, 'fr')}"
    rows = made_up.make_documents(
        [
            french,
            made_up.prose("brief", 12, "de"),
            "совсем другой язык " * 9,
            "12 + 3",
            "",
            None,
        ]
    )
    filtered_df = language.filter_by_language_score(
        made_up.corpus(spark, rows), profiles
    )
    assert rows_of(filtered_df.sort("doc_id")) == [
        rows[0] | {"lang": "fr"},
        rows[1] | {"lang": "de"},
    ]


def test_ties_break_alphabetically_and_language_is_undetermined_without_profiles(spark):
    docs_df = made_up.corpus(
        spark, [made_up.make_document(1, "same words", lang) for lang in ("zz", "aa")]
    )
    for training_df, expected in ((docs_df, ("aa", 1)), (docs_df.limit(0), ("und", 0))):
        predictions_df = language.predict_language(
            docs_df, language.learn_profiles(training_df)
        )
        assert predictions_df.select("lang_pred", "score").collect() == [expected] * 2
