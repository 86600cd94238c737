"""Balanced sharding using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a key maps to the next node clockwise. The keys between
two nodes form an arc. Load balancing needs only the count per arc, and the number of arcs is fixed by the
ring. Each key is then assigned by its rank within its arc.
"""

import math
from collections import deque
from collections.abc import Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from dryspell.llm.ranking import assign_to_runs
from dryspell.llm.rows import materialize, unwrap_row, wrap_row

VIRTUAL_NODES = 256


class Transfer(NamedTuple):
    """An assignment of the next `keys` keys of an `arc` to consecutive slots of a `shard`."""

    arc: int
    keys: int
    shard: int
    first_slot: int
    home_shard: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard`, its `slot` in that shard (contiguous from 0) and its key's `home_shard` on the ring.

    No shard exceeds the mean size by more than the fraction `slack`, rounded up. With no slack, row counts differ
    by at most one. Assignment uses only the key, so duplicate texts are spread evenly. Null and duplicate keys are
    assigned like any other, one slot per row, in arbitrary relative order. Hot keys are spread across tasks.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and slack cannot be negative."
        )
    node_positions, node_shards = build_hash_ring(num_shards, virtual_nodes)
    broadcast_ring = df.sparkSession.sparkContext.broadcast(node_positions)

    @arrow_udf("bigint")
    def find_arc(positions: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_ring.value, positions.to_numpy())
            % len(broadcast_ring.value)
        )

    hashed_df = materialize(
        wrap_row(df, arc=find_arc(xxhash64(key)), draw=_arc_sort_key(xxhash64(key)))
    )
    transfers = balance_shard_loads(
        dict(hashed_df.groupBy("arc").count().collect()), node_shards, slack
    )
    return unwrap_row(
        assign_to_runs(hashed_df, transfers, Transfer._fields),
        shard=col("shard").cast("int"),
        slot=col("first_slot") + col("step"),
        home_shard=col("home_shard").cast("int"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write rows to a new `output_dir` as Parquet, partitioned by shard. Each file holds a sorted range of slots."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> tuple[np.ndarray, list[int]]:
    """Return the virtual nodes' positions in clockwise order, and their shards. Adding a shard moves no nodes."""
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    node_positions = np.fromiter(
        map(xxhash.xxh64_intdigest, node_names), np.uint64
    ).view(np.int64)
    order = np.argsort(node_positions, kind="stable")
    return node_positions[order], (order // virtual_nodes).tolist()


def balance_shard_loads(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], slack: float = 0.0
) -> list[Transfer]:
    """Assign keys to their home shard until it is full, then overflow clockwise to the next nodes with capacity."""
    num_shards = max(node_shards) + 1
    total_keys = sum(arc_counts.values())
    capacity, remainder = divmod(
        total_keys + math.floor(total_keys * slack), num_shards
    )
    loads, transfers = [0] * num_shards, []

    def allocate(arc: int, num_keys: int, shard: int) -> int:
        assigned = min(num_keys, capacity + (shard < remainder) - loads[shard])
        if assigned:
            transfers.append(
                Transfer(arc, assigned, shard, loads[shard], node_shards[arc])
            )
            loads[shard] += assigned
        return num_keys - assigned

    overflow = {
        arc: unassigned
        for arc, num_keys in sorted(arc_counts.items())
        if (unassigned := allocate(arc, num_keys, node_shards[arc]))
    }
    pending = deque()
    nodes = cycle(enumerate(node_shards))
    while overflow or pending:
        node, shard = next(nodes)
        if node in overflow:
            pending.append((node, overflow.pop(node)))
        while pending:
            arc, num_keys = pending.popleft()
            if unassigned := allocate(arc, num_keys, shard):
                pending.appendleft((arc, unassigned))
                break
    return transfers


def _arc_sort_key(position: Column) -> Column:
    """Return a row's sort key within its arc: a hash of its position, salted if that is duplicated within a batch.

    Rows with equal sort keys are ranked by a single task, so salting avoids skew on hot keys.
    """

    @arrow_udf("boolean")
    def is_duplicate(positions: pa.Array) -> pa.Array:
        _, inverse, counts = np.unique(
            positions.to_numpy(), return_inverse=True, return_counts=True
        )
        return pa.array(counts[inverse] > 1)

    return xxhash64(
        position, when(is_duplicate(position), monotonically_increasing_id())
    )
