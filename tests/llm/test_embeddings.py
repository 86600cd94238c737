"""Test cover trees and their traversal against all-pairs cosine similarity. All vectors are synthetic."""

import math

import numpy as np
import pytest

from dryspell.llm import embeddings, queries
from dryspell.llm.cover_tree import (
    CoverTree,
    normalize_vectors,
    find_similar_node_pairs,
)
from tests.llm import by_hand
from tests.made_up import create_df
from tests.support import assert_same_rows, read_input_rows, runs

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int, node string, vector string, copies string"


def make_clustered_vectors(
    seed: int, count: int, dim: int, cluster_std: float, n_clusters: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, dim))[rng.integers(n_clusters, size=count)]
    return centroids + cluster_std * rng.normal(size=(count, dim))


def cosine_similarities(rows: list[dict]) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with NaN for pairs that are not compared."""
    groups = {}
    similarities = np.full((len(rows), len(rows)), np.nan)
    for i, row in enumerate(rows):
        vector = np.array(row["embedding"] or [], float)
        if row["label"] is not None and vector.any() and np.isfinite(vector).all():
            groups.setdefault((row["label"], len(vector)), {})[i] = vector / math.hypot(
                *vector
            )
    for group in groups.values():
        unit_vectors = np.array(list(group.values()))
        similarities[np.ix_(list(group), list(group))] = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, np.nan)
    return similarities


def expected_groups(rows: list[dict]) -> list[dict]:
    adjacency = cosine_similarities(rows) >= 0.93
    ids = [row["vec_id"] for row in rows]
    component_ids = by_hand.component_ids(ids, lambda a, b: adjacency[a, b])
    return [
        {
            "vec_id": vec_id,
            "n_links": n_links,
            "component_id": min_id,
            "kept": vec_id is not None and vec_id == min_id,
        }
        for vec_id, n_links, min_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]


def make_labelled_rows(*groups: np.ndarray) -> list[dict]:
    vectors = (
        (label, vector)
        for label, group in enumerate(groups)
        for vector in group.tolist()
    )
    return [
        {"vec_id": n * 37 % 1009, "embedding": vector, "label": label}
        for n, (label, vector) in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    ("width", "spread", "centres"),
    [(2, 1, 1), (3, 1, 50), (16, 0.2, 5), (64, 0.001, 3), (64, 9, 1)],
)
def test_traversal_yields_each_similar_pair_exactly_once(width, spread, centres):
    left_vectors, right_vectors = np.split(
        make_clustered_vectors(width, 900, width, spread, centres), [400]
    )
    left = CoverTree(left_vectors)
    right = CoverTree(right_vectors)
    pair_counts = np.zeros((400, 500), int)
    for node_pairs in find_similar_node_pairs(left, right, 0.93):
        for a, b in zip(*node_pairs):
            pair_counts[
                left.start[a] : left.stop[a], right.start[b] : right.stop[b]
            ] += 1
    assert (
        pair_counts
        == (
            normalize_vectors(left_vectors)[left.order]
            @ normalize_vectors(right_vectors)[right.order].T
            >= 0.93
        )
    ).all()


def test_tree_satisfies_nesting_and_covering_invariants():
    tree = CoverTree(make_clustered_vectors(1, 2000, 3, 1, 50))
    for node in np.flatnonzero(tree.stop - tree.start > 1):
        children = tree.children(np.array([node]))
        assert [tree.start[node], *tree.stop[children]] == [
            *tree.start[children],
            tree.stop[node],
        ]
        members = tree.points[tree.start[node] : tree.stop[node]]
        assert np.linalg.norm(members - members[0], axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        assert (
            tree.radius[children].max()
            <= 2 ** math.ceil(math.log2(tree.radius[node])) / 2
        )


def test_tight_clusters_are_matched_or_pruned_without_expanding_nodes():
    tree = CoverTree(make_clustered_vectors(2, 3000, 64, 0.001, 3))
    assert sum(len(a) for a, _ in find_similar_node_pairs(tree, tree, 0.93)) == 3


@runs(queries.embedding_groups, "sf0.001")
def test_embedding_groups_match_reference_on_sample_data(result, folder):
    assert_same_rows(result, expected_groups(read_input_rows("embeddings", folder)))


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_grouping_handles_chains_dense_clusters_duplicates_and_edge_cases(
    spark, block_rows
):
    arc = np.array([(math.cos(step / 3), math.sin(step / 3)) for step in range(15)])
    rows = make_labelled_rows(
        make_clustered_vectors(3, 150, 8, 0.3, 6),
        make_clustered_vectors(4, 500, 8, 0.01, 2),
        arc,
        np.ones((40, 8)),
    )
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [[1e300, 1e299], [1e-300, 0.0], [1.0, -0.0], [1.0, 0.0, 0.0]]
    rows += [
        {"vec_id": -n, "embedding": vector, "label": 2}
        for n, vector in enumerate(invalid + valid, 1)
    ]
    rows += [
        rows[0],
        rows[1] | {"vec_id": None},
        *[rows[2] | {"label": None}] * 2,
        dict.fromkeys(rows[0]),
    ]
    result_df = embeddings.find_near_duplicate_vectors(
        create_df(spark, rows, EMBEDDING_SCHEMA).repartition(3), block_rows=block_rows
    )
    assert_same_rows(result_df, expected_groups(rows))


def test_similar_pairs_are_exact_and_threshold_is_inclusive(spark):
    rows = make_labelled_rows(
        make_clustered_vectors(5, 120, 4, 1, 9),
        np.array([[1, 0], [3, 4], [3, -4.000001]]),
    )
    ids = np.array([row["vec_id"] for row in rows])
    expected = [
        {"a": a, "b": b}
        for a, b in ids[np.argwhere(cosine_similarities(rows) >= 0.6)].tolist()
        if a < b
    ]
    assert {"a": min(ids[-3:-1]), "b": max(ids[-3:-1])} in expected
    assert_same_rows(
        embeddings.find_similar_pairs(
            create_df(spark, rows, EMBEDDING_SCHEMA), threshold=0.6, block_rows=32
        ),
        expected,
    )
