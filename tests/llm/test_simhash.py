"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string

from dryspell.llm import queries, simhash, vantage
from tests.llm import by_hand, made_up
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_input_rows,
    rows_of,
    runs,
)

ORIGINAL_TEXT = made_up.prose("original", 1500)
EDITED_TEXTS = [
    ORIGINAL_TEXT.replace(" of ", " OFF ", num_edits) for num_edits in range(0, 40, 2)
]
ROWS = [
    *made_up.EDGE_CASE_DOCUMENTS,
    *made_up.make_documents(
        [*EDITED_TEXTS, ORIGINAL_TEXT.upper(), "a b", "A\tB", "b a"]
    ),
]
ROWS += [made_up.make_document(None, "a b")]


def expected_groups(rows: list[dict]) -> list[dict]:
    fingerprints = [by_hand.simhash(row["text"]) for row in rows]
    doc_ids = [row["doc_id"] for row in rows]
    component_ids = by_hand.component_ids(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in zip(
            doc_ids, fingerprints, component_ids
        )
    ]


@runs(queries.simhash_groups, "sf0.001")
def test_sample_corpus_groups_match_reference(result, folder):
    assert_same_rows(result, expected_groups(read_input_rows("documents", folder)))


def test_groups_edge_cases_and_transitive_near_duplicates(spark):
    groups_df = simhash.find_near_duplicate_groups(
        made_up.corpus(spark, ROWS, clashing=True)
    )
    expected = expected_groups(ROWS)
    assert len({row["fingerprint"] for row in expected if row["component_id"] == 0}) > 2
    assert_same_rows(
        groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint")),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = simhash.drop_near_duplicates(
        made_up.corpus(spark, ROWS, clashing=True)
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?key",
                get_executed_plan(deduplicated_df),
            )
        )
        == 2
    )
    deduplicated_rows = rows_of(deduplicated_df)
    made_up.assert_columns_preserved(deduplicated_rows)
    # doc_id -10 has two different texts, so it identifies two groups.
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [*{row["component_id"] for row in expected_groups(ROWS)}, -10]
    )


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_fingerprint_supports_custom_shingle_sizes(spark, shingle_words):
    docs_df = made_up.corpus(spark, made_up.EDGE_CASE_DOCUMENTS).withColumn(
        "value", simhash.fingerprint(col("text"), shingle_words)
    )
    assert all(
        row["value"] % 2**64 == by_hand.simhash(row["text"], shingle_words)
        for row in rows_of(docs_df)
    )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_finds_all_pairs_across_shard_and_branch_boundaries(spark, max_distance):
    rng = np.random.default_rng(max_distance)
    random_hashes = rng.integers(-(2**63), 2**63, 2000)
    neighbor_hashes = random_hashes ^ np.bitwise_xor.reduce(
        1 << rng.integers(64, size=(max_distance, 2000))
    )
    clustered_hashes = random_hashes[0] ^ rng.integers(2**14, size=1000)
    fingerprints = np.unique(
        np.concatenate([random_hashes, neighbor_hashes, clustered_hashes])
    )
    a, b = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= max_distance,
            1,
        )
    )

    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    shard_sizes = [
        row["count"]
        for row in vantage._group_by_shard(df, max_distance).count().collect()
    ]
    assert len(shard_sizes) > 4 and max(shard_sizes) < len(fingerprints) / 2
    assert_same_rows(
        vantage.find_close_pairs(df, max_distance),
        pa.table({"a": fingerprints[a], "b": fingerprints[b]}),
    )
