"""Exact search for close pairs of 64-bit fingerprints with a vantage-point tree (Yianilos, 1993).

Each node splits its fingerprints by Hamming distance to a vantage point. By the triangle inequality, those distances
differ by at most d for a pair within d bits. The inner branch therefore overlaps the outer one by d, so every close
pair is fully contained in at least one branch and the branches can be searched independently.

The top of the tree is built from a sample, and its leaves define the shards. Each shard's task builds its subtree.
The sample only affects shard balance: any tree produces the same pairs.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from dryspell.llm.rows import bounded_sample, materialize
from dryspell.operators.components import find_component_roots
from dryspell.session import get_shuffle_partitions

MIN_SHARD_ROWS = 512
MAX_SHARD_ROWS = 2_000_000
SAMPLE_PER_SHARD = 32
# Caps the sample size, and therefore the size of the broadcast tree.
MAX_SAMPLE = 500_000

_LEAF_ROWS = 256
_VANTAGE_TRIALS = 8
# A split saves no comparisons if its larger branch holds more than _MAX_BRANCH_SHARE of the rows. Splits up to
# _MAX_SHARD_SHARE are still useful for limiting shard size.
_MAX_BRANCH_SHARE = 0.72
_MAX_SHARD_SHARE = 0.85
_PAIRS_PER_BATCH = 2**21


class Split(NamedTuple):
    vantage: np.uint64
    radius: int
    overlap: int

    def branches(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count(fingerprints ^ self.vantage)
        return (
            fingerprints[distance <= self.radius + self.overlap],
            fingerprints[distance > self.radius],
        )


def find_close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`."""

    def search_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _iter_close_pairs(
            _fingerprints_as_uint64(pa.Table.from_batches(shard)), max_distance
        ):
            yield pa.record_batch(
                list(np.sort(pairs.view(np.int64), axis=0)), ["a", "b"]
            )

    return (
        _group_by_shard(fingerprints, max_distance)
        .applyInArrow(search_shard, "a bigint, b bigint")
        .distinct()
    )


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges `a`, `b` spanning the components of `find_close_pairs`, at most one per fingerprint and shard."""

    def search_shard(shard: pa.Table) -> pa.Table:
        nodes = np.sort(_fingerprints_as_uint64(shard))
        roots = np.arange(len(shard))
        for pairs in _iter_close_pairs(nodes, max_distance):
            roots = find_component_roots(
                len(nodes), roots[np.searchsorted(nodes, pairs)]
            )[roots]
        return pa.table(
            {"a": nodes.view(np.int64), "b": nodes[roots].view(np.int64)}
        ).filter(nodes != nodes[roots])

    return _group_by_shard(fingerprints, max_distance).applyInArrow(
        search_shard, "a bigint, b bigint"
    )


def _group_by_shard(fingerprints: DataFrame, max_distance: int) -> GroupedData:
    spark = fingerprints.sparkSession
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    num_rows = distinct_df.count()
    shard_rows = min(
        max(num_rows // get_shuffle_partitions(spark), MIN_SHARD_ROWS), MAX_SHARD_ROWS
    )
    sample = bounded_sample(
        distinct_df,
        "fingerprint",
        num_rows,
        min(num_rows * SAMPLE_PER_SHARD // shard_rows, MAX_SAMPLE),
    )
    tree = spark.sparkContext.broadcast(
        _build_routing_tree(_fingerprints_as_uint64(sample.toArrow()), max_distance)
    )
    return distinct_df.mapInArrow(
        partial(_route_to_shards, tree=tree), "shard bigint, fingerprint bigint"
    ).groupBy("shard")


def _fingerprints_as_uint64(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _find_best_split(
    fingerprints: np.ndarray, overlap: int, max_share: float, rng: np.random.Generator
) -> Split | None:
    """Pick the sampled vantage point and radius that minimize the larger branch, or None if it exceeds `max_share`."""
    candidates = rng.choice(fingerprints, _VANTAGE_TRIALS)
    cumulative_counts = np.cumsum(
        [
            np.bincount(np.bitwise_count(fingerprints ^ point), minlength=65 + overlap)
            for point in candidates
        ],
        1,
    )
    max_branch_sizes = np.maximum(
        cumulative_counts[:, overlap:], len(fingerprints) - cumulative_counts[:, :65]
    )
    trial, radius = np.unravel_index(max_branch_sizes.argmin(), max_branch_sizes.shape)
    return (
        Split(candidates[trial], int(radius), overlap)
        if max_branch_sizes.min() <= max_share * len(fingerprints)
        else None
    )


def _build_routing_tree(sample: np.ndarray, max_distance: int) -> dict[int, tuple]:
    """Map each internal node id to its split. The root is 1, and node n has children 2n and 2n + 1."""
    splits = {}
    stack = [(1, sample)]
    rng = np.random.default_rng(0)
    while stack:
        node, fingerprints = stack.pop()
        if len(fingerprints) > SAMPLE_PER_SHARD and (
            split := _find_best_split(fingerprints, max_distance, _MAX_SHARD_SHARE, rng)
        ):
            splits[node] = tuple(split)
            stack += enumerate(split.branches(fingerprints), 2 * node)
    return splits


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], tree: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves, stack = {}, [(1, _fingerprints_as_uint64(batch))]
        while stack:
            node, fingerprints = stack.pop()
            if len(fingerprints) and node in tree.value:
                stack += enumerate(
                    Split(*tree.value[node]).branches(fingerprints), 2 * node
                )
            else:
                leaves[node] = fingerprints
        shard_ids = np.repeat(
            list(leaves), [len(fingerprints) for fingerprints in leaves.values()]
        )
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "fingerprint": np.concatenate(list(leaves.values())).view(np.int64),
            }
        )


def _iter_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a shard's close pairs in bounded batches of shape (2, n). Pairs in a branch overlap may be duplicated."""
    buffer, num_buffered = [], 0
    for leaf in _iter_leaves(fingerprints, max_distance):
        block_size = _PAIRS_PER_BATCH // len(leaf) + 1
        for start in range(0, len(leaf), block_size):
            remaining = leaf[start:]
            pair_indices = np.array(
                np.nonzero(
                    np.bitwise_count(remaining[:block_size, None] ^ remaining)
                    <= max_distance
                )
            )
            buffer.append(remaining[pair_indices[:, pair_indices[0] < pair_indices[1]]])
            if (num_buffered := num_buffered + buffer[-1].shape[1]) > _PAIRS_PER_BATCH:
                yield np.hstack(buffer)
                buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _iter_leaves(fingerprints: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    stack = [fingerprints]
    rng = np.random.default_rng(0)
    while stack:
        fingerprints = stack.pop()
        if len(fingerprints) > _LEAF_ROWS and (
            split := _find_best_split(
                fingerprints, max_distance, _MAX_BRANCH_SHARE, rng
            )
        ):
            stack += split.branches(fingerprints)
        else:
            yield fingerprints
