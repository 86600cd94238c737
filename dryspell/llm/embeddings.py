"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Each label's distinct vectors are sorted using a cover tree of sampled landmarks and split into blocks. The blocks
form a hierarchy of bounding balls, which Spark traverses pairwise, level by level. Each block pair that cannot be
pruned or proven fully linked from its covering radii goes to one task, which traverses the two blocks' cover trees.

Pruning depends on the data. An exact search can prune little when vectors are spread uniformly over many
dimensions. The cost is then quadratic in the number of vectors per label, but remains balanced across tasks.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, first, size

from dryspell.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    normalize_vectors,
    cosine_to_distance,
    expand_ranges,
    find_similar_node_pairs,
)
from dryspell.llm.rows import bounded_sample, materialize, with_component
from dryspell.operators.components import find_component_roots
from dryspell.operators.keyed import join_summary
from dryspell.operators.ranks import number_rows

SIMILARITY_THRESHOLD = 0.93
BLOCK_ROWS = 4096
# Maximum number of vectors sampled as landmarks. Landmarks only affect block assignment, not the resulting links.
MAX_LANDMARKS = 2048

_LANDMARKS_PER_BLOCK = 16
_FAN_OUT = 8
_VALID_VECTOR_SQL = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


class _Block(NamedTuple):
    tree: CoverTree
    nodes: np.ndarray
    copies: np.ndarray


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` and `kept` flag.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals `vec_id`.

    Two rows are linked if they have the same `label` and `embedding` dimension and their cosine similarity is at
    least `threshold` (inclusive). Rows have no links if the label is null, or if the vector is null, empty, all zeros
    or contains a null or non-finite value. Duplicate rows are preserved and linked to each other. Rows with a null id
    are linked as usual but never kept. Links are counted in bulk, so large duplicate groups never expand into pairs.
    """
    vectors_df = _rows(embeddings)
    points = _prepare_points(vectors_df, block_rows)

    def count_links(block_pair: pa.Table) -> pa.Table:
        return _count_block_links(_unpack_blocks(block_pair), threshold)

    block_pairs, proven_counts = _traverse_balls(
        points, threshold, block_rows, prove_links=True
    )
    link_counts = _group_by_block_pair(points, block_pairs, block_rows).applyInArrow(
        count_links, "node bigint, partner bigint, reached bigint"
    )
    link_counts = materialize(reduce(DataFrame.union, proven_counts, link_counts))
    node_totals = link_counts.groupBy("node").agg(F.sum("reached").alias("reached"))
    members = with_component(
        points.join(node_totals, "node"),
        link_counts.selectExpr("node AS a", "partner AS b"),
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    members = join_summary(members, component_ids, ["component"]).select(
        "label", "vector", "reached", "component_id"
    )
    return (
        join_summary(vectors_df, members, ["label", "vector"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(reached - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "(vec_id = component_id) IS TRUE AS kept")
    )


def find_similar_pairs(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the pairs of distinct vectors linked by `find_near_duplicate_vectors`, as their smallest ids `a` and `b`."""
    points = _prepare_points(_rows(embeddings), block_rows)

    def search_block_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_similar_pairs(
            _unpack_blocks(pa.Table.from_batches(batches)), threshold
        )

    block_pairs, _ = _traverse_balls(points, threshold, block_rows, prove_links=False)
    links = _group_by_block_pair(points, block_pairs, block_rows).applyInArrow(
        search_block_pair, "node bigint, partner bigint"
    )
    node_ids = points.select("node", "first_id")
    links_with_ids = links.join(node_ids, "node").join(
        node_ids.toDF("partner", "other_id"), "partner"
    )
    return links_with_ids.selectExpr(
        "least(first_id, other_id) AS a", "greatest(first_id, other_id) AS b"
    )


def _rows(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr("vec_id", "label", "embedding AS vector")


def _prepare_points(vectors_df: DataFrame, block_rows: int) -> DataFrame:
    """Deduplicate valid vectors and assign each a unique `node`, a search `space` and an index (`place`) within it."""
    distinct = vectors_df.where(_VALID_VECTOR_SQL).groupBy("label", "vector")
    distinct = materialize(
        distinct.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    num_vectors = distinct.count()
    sample = bounded_sample(
        distinct,
        "vector",
        num_vectors,
        min(_LANDMARKS_PER_BLOCK * num_vectors // block_rows, MAX_LANDMARKS),
    )
    with_locality = distinct.withColumns(
        {"width": size("vector"), "locality": _locality_sort_key(sample)}
    )
    numbered = number_rows(
        materialize(with_locality), ["label", "width", "locality", "vector"], "node"
    )
    spaces = numbered.groupBy("label", "width").agg(F.min("node").alias("space"))
    points = join_summary(numbered, spaces, ["label", "width"]).withColumn(
        "place", expr("node - space")
    )
    return materialize(points.drop("width", "locality"))


def _locality_sort_key(sample: DataFrame) -> Column:
    """Build a key that sorts vectors by their nearest landmark's position in the cover tree, then by distance to it."""
    matrices = _iter_matrices_by_dimension(sample.toArrow()["vector"].combine_chunks())
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(
        {m.shape[1]: CoverTree(m).points for _, m in matrices}
    )

    @arrow_udf("double")
    def compute_locality(vectors: pa.Array) -> pa.Array:
        locality = np.zeros(len(vectors))
        for start in range(0, len(vectors), 1024):
            for indices, matrix in _iter_matrices_by_dimension(
                vectors[start : start + 1024]
            ):
                if (
                    landmarks := broadcast_landmarks.value.get(matrix.shape[1])
                ) is not None:
                    similarities = normalize_vectors(matrix) @ landmarks.T
                    locality[start + indices] = (
                        similarities.argmax(axis=1) + (1 - similarities.max(axis=1)) / 2
                    )
        return pa.array(locality)

    return compute_locality("vector")


def _iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, vectors.take(indices).flatten().to_numpy().astype(
            np.float64
        ).reshape(-1, dimension)


def _traverse_balls(
    points: DataFrame, threshold: float, block_rows: int, prove_links: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidate block pairs (`a` <= `b`) to search and the link counts for fully linked ball pairs."""
    max_distance = float(cosine_to_distance(threshold))
    max_position = points.agg(F.max("place")).first()[0] or 0
    levels = [_build_enclosing_balls(_build_leaf_balls(points), block_rows)]
    while block_rows * _FAN_OUT ** len(levels) <= max_position:
        levels.append(_build_enclosing_balls(levels[-1], _FAN_OUT))

    pairs = levels[-1].where("ball = 0").selectExpr("space", "0L AS a", "0L AS b")
    proven_counts = []
    for height, balls in reversed(list(enumerate(levels))):
        for side in "ab":
            children = balls.selectExpr(
                "space", f"ball DIV {_FAN_OUT} AS {side}", f"struct(*) AS {side}_ball"
            )
            pairs = pairs.join(children, ["space", side])
        centre_distance = _euclidean_distance_sql("a_ball.centre", "b_ball.centre")
        radius_sum = "a_ball.radius + b_ball.radius"
        pairs = materialize(
            pairs.where(
                f"a_ball.ball <= b_ball.ball AND {centre_distance} <= {max_distance + DISTANCE_TOLERANCE}D + {radius_sum}"
            ).selectExpr(
                "space",
                *(
                    f"({side}_ball.ball, {side}_ball.node, {side}_ball.copies) AS {side}"
                    for side in "ab"
                ),
                f"{prove_links} AND {centre_distance} + {radius_sum} <= {max_distance - DISTANCE_TOLERANCE}D AS linked",
            )
        )
        if not pairs.where("linked").isEmpty():
            proven_counts.append(
                _count_ball_links(
                    points, pairs.where("linked"), block_rows * _FAN_OUT**height
                )
            )
        pairs = pairs.where("NOT linked").selectExpr(
            "space", "a.ball AS a", "b.ball AS b"
        )
    return pairs, proven_counts


def _build_leaf_balls(points: DataFrame) -> DataFrame:
    """Build a zero-radius ball for each normalized vector. `explode` ensures each divisor is computed once per vector."""
    with_max_abs = points.selectExpr(
        "*",
        "explode(array(double(array_max(transform(vector, x -> abs(x)))))) AS largest",
    )
    norm_sql = "explode(array(sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x / largest, 2))))) AS norm"
    centre_sql = "transform(vector, x -> x / largest / norm) AS centre"
    return with_max_abs.selectExpr("*", norm_sql).selectExpr(
        "space", "place AS ball", "node", "copies", centre_sql, "0D AS radius"
    )


def _build_enclosing_balls(balls: DataFrame, group_size: int) -> DataFrame:
    """Build a parent ball for every `group_size` consecutive balls, reusing the first child's centre and node."""
    parent_centre_sql = (
        "first(centre) OVER (PARTITION BY space, parent ORDER BY ball) AS hub"
    )
    children = balls.selectExpr("*", f"ball DIV {group_size} AS parent").selectExpr(
        "*", parent_centre_sql
    )
    parents = children.groupBy("space", "parent").agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        first("hub").alias("centre"),
        expr(f"max({_euclidean_distance_sql('centre', 'hub')} + radius) AS radius"),
    )
    return materialize(parents.withColumnRenamed("parent", "ball"))


def _euclidean_distance_sql(left: str, right: str) -> str:
    return f"sqrt(aggregate(zip_with({left}, {right}, (x, y) -> x - y), 0D, (total, x) -> total + x * x))"


def _count_ball_links(
    points: DataFrame, linked_pairs: DataFrame, ball_rows: int
) -> DataFrame:
    """Count each vector's matching rows in fully linked balls, and connect the vectors via each ball's first node."""
    directed_pairs = linked_pairs.selectExpr(
        "space",
        "inline(array_distinct(array((a AS own, b AS other), (b AS own, a AS other))))",
    )
    ball_counts = directed_pairs.groupBy("space", "own.ball").agg(
        F.min("own.node").alias("partner"), F.sum("other.copies").alias("reached")
    )
    members = join_summary(
        points.selectExpr("space", f"place DIV {ball_rows} AS ball", "node"),
        ball_counts,
        ["space", "ball"],
    )
    return members.select("node", "partner", "reached").union(
        linked_pairs.selectExpr("a.node", "b.node", "0L")
    )


def _group_by_block_pair(
    points: DataFrame, block_pairs: DataFrame, block_rows: int
) -> GroupedData:
    required_blocks = block_pairs.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS block"
    )
    blocks = points.selectExpr(
        "space", f"place DIV {block_rows} AS block", "node", "copies", "vector"
    )
    return blocks.join(required_blocks, ["space", "block"]).groupBy("space", "a", "b")


def _unpack_blocks(block_pair: pa.Table) -> list[_Block]:
    """Split a block pair into its one or two blocks and build a cover tree for each."""
    blocks = []
    for block_id in pc.unique(block_pair["block"]).sort():
        rows = block_pair.filter(pc.equal(block_pair["block"], block_id))
        [(_, vectors)] = _iter_matrices_by_dimension(rows["vector"].combine_chunks())
        tree = CoverTree(vectors)
        blocks.append(
            _Block(
                tree,
                rows["node"].to_numpy()[tree.order],
                rows["copies"].to_numpy()[tree.order],
            )
        )
    return blocks


def _count_block_links(blocks: list[_Block], threshold: float) -> pa.Table:
    """Return each linked vector's count of matching rows in the other block, with its component root as `partner`.

    A block paired with itself yields each link in both directions, and each vector's count includes its own copies.
    """
    left, right = blocks[0].tree, blocks[-1].tree
    nodes = np.concatenate([block.nodes for block in blocks])
    cumulative_copies = np.cumsum(
        np.concatenate([[0], *(block.copies for block in blocks)])
    )
    right_offset = len(nodes) - len(right.order)
    roots = np.arange(len(nodes))
    # Use difference arrays so that updating a tree node's whole range only touches its two endpoints.
    match_counts, linked_to_next = np.zeros((2, len(nodes) + 1), np.int64)
    for a, b in find_similar_node_pairs(left, right, threshold):
        if not len(a):
            continue
        spans = [
            (left.start[a], left.stop[a]),
            (right.start[b] + right_offset, right.stop[b] + right_offset),
        ]
        for (start, stop), (other_start, other_stop) in zip(
            spans[: len(blocks)], reversed(spans)
        ):
            _add_to_ranges(
                match_counts,
                start,
                stop,
                cumulative_copies[other_stop] - cumulative_copies[other_start],
            )
            _add_to_ranges(linked_to_next, start, stop - 1, 1)
        roots = find_component_roots(
            len(nodes), roots[np.array([start for start, _ in spans])]
        )[roots]
    linked_indices = np.flatnonzero(np.cumsum(linked_to_next))
    roots = find_component_roots(
        len(nodes), roots[np.array([linked_indices, linked_indices + 1])]
    )[roots]
    match_counts = np.cumsum(match_counts[:-1])
    return pa.table(
        {"node": nodes, "partner": nodes[roots], "reached": match_counts}
    ).filter(match_counts > 0)


def _add_to_ranges(
    differences: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    increments: np.ndarray | int,
) -> None:
    np.add.at(differences, starts, increments)
    np.subtract.at(differences, stops, increments)


def _iter_similar_pairs(
    blocks: list[_Block], threshold: float
) -> Iterator[pa.RecordBatch]:
    (left, left_nodes, _), (right, right_nodes, _) = blocks[0], blocks[-1]
    for a, b in find_similar_node_pairs(left, right, threshold):
        b = np.repeat(b, left.stop[a] - left.start[a])
        nodes = np.repeat(
            left_nodes[expand_ranges(left.start[a], left.stop[a])],
            right.stop[b] - right.start[b],
        )
        neighbours = right_nodes[expand_ranges(right.start[b], right.stop[b])]
        yield pa.record_batch({"node": nodes, "partner": neighbours}).filter(
            nodes < neighbours
        )
