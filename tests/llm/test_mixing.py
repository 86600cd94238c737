"""Test token budgets against hand-computed values, and document sampling against a reference sort of each leaf."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, substring_index, xxhash64

from dryspell.llm import mixing, queries
from dryspell.llm.mixing import MixtureLevel, Mixture
from dryspell.llm.rows import document_key
from dryspell.llm.tokens import Encoder
from tests.llm import made_up
from tests.support import assert_same_rows, rows_of, runs

AVAILABLE_BY_SOURCE = {
    "web/en/a": 5000,
    "web/en/b": 20,
    "web/de/c": 5000,
    "books/en/d": 150,
    "books/de/e": 30,
    "spam/en/f": 900,
}


def levels() -> list[MixtureLevel]:
    return [
        MixtureLevel(substring_index("source", "/", 1), {"spam": 0}),
        MixtureLevel(col("lang"), {"en": 3, ("books", "en"): 1}),
        MixtureLevel(substring_index("source", "/", -1)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for source, remaining in AVAILABLE_BY_SOURCE.items():
        while size := min(remaining, rng.randint(1, 9)):
            rows.append(
                made_up.make_document(
                    len(rows), "x" * size, source.split("/")[1], source
                )
            )
            remaining -= size
    return made_up.corpus(spark, rows)


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        pytest.param(160, [30, 30, 20, 40, 40], id="no shortage"),
        pytest.param(640, [200, 40, 80, 260, 60], id="siblings make up for it"),
        pytest.param(1600, [890, 40, 310, 300, 60], id="a whole domain runs out"),
        pytest.param(10**9, [10_000, 40, 10_000, 300, 60], id="everything runs out"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(docs, tokens, budgets):
    plan_df = mixing.plan_mixture(
        docs, Mixture(levels(), tokens, max_epochs=2), length("text")
    )
    assert {row["path"][-1]: row["budget"] for row in rows_of(plan_df)} == dict(
        zip("abcde", budgets)
    )


def test_each_leaf_samples_full_epochs_then_a_prefix_of_the_next(docs):
    mixture = Mixture(levels(), 641, max_epochs=2, seed=5)
    plan = rows_of(mixing.plan_mixture(docs, mixture, length("text")))
    assert sum(leaf["budget"] for leaf in plan) == 641

    sort_keys = array(
        *(
            xxhash64(lit(5), lit(epoch).cast("bigint"), document_key())
            for epoch in range(2)
        )
    )
    rows = rows_of(docs.withColumn("draws", sort_keys))
    expected = []
    for leaf in plan:
        leaf_rows = [row for row in rows if row["source"] == "/".join(leaf["path"])]
        candidates = sorted(
            (epoch, row["draws"][epoch], row["doc_id"], row["n_chars"])
            for epoch in (0, 1)
            for row in leaf_rows
        )
        running_totals = list(accumulate((size for *_, size in candidates), initial=0))
        cutoff = min(
            range(len(running_totals)),
            key=lambda count: abs(running_totals[count] - leaf["budget"]),
        )
        expected += [
            {"doc_id": doc_id, "epoch": epoch}
            for epoch, _, doc_id, _ in candidates[:cutoff]
        ]
    assert_same_rows(
        mixing.mix_documents(docs.repartition(7), mixture, length("text")).select(
            "doc_id", "epoch"
        ),
        expected,
    )


def test_edge_case_rows_appear_once_per_epoch_when_budget_exceeds_capacity(spark):
    mixture = Mixture(
        [MixtureLevel(col("lang"), {None: 2}), MixtureLevel(col("source"))],
        share=9,
        max_epochs=3,
    )
    mixed_rows = rows_of(
        mixing.mix_documents(
            made_up.corpus(spark, made_up.EDGE_CASE_DOCUMENTS, clashing=True),
            mixture,
            col("n_chars"),
        )
    )
    made_up.assert_columns_preserved(mixed_rows)
    assert Counter(
        (row["doc_id"], row["text"], row["epoch"]) for row in mixed_rows
    ) == Counter(
        (row["doc_id"], row["text"], epoch)
        for row in made_up.EDGE_CASE_DOCUMENTS
        for epoch in range(3)
    )


@runs(queries.training_mix, "sf0.01")
def test_training_mix_matches_domain_weights_on_sample_corpus(spark, result, folder):
    token_sum = F.sum(Encoder(spark).count(col("text")) + 1)
    [total_tokens] = queries.read_table(spark, folder).agg(token_sum).first()
    tokens_by_domain = dict(
        spark.createDataFrame(result).groupBy(col("leaf")[0]).agg(token_sum).collect()
    )
    expected = {
        domain: weight * queries.BUDGET_SHARE * total_tokens
        for domain, weight in queries.DOMAIN_WEIGHTS.items()
    }
    assert tokens_by_domain == pytest.approx(expected, rel=0.1)
