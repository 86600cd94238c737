"""Test consistent hashing: shard balance, clockwise overflow, and key movement when a shard is added."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from dryspell.llm import queries, sharding
from tests.llm import made_up
from tests.support import assert_same_rows, read_input_rows, rows_of, runs


def assert_balanced(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


@runs(queries.shard_manifest, "sf0.01")
def test_sample_corpus_manifest_is_complete_and_balanced(result, folder):
    expected = [
        {
            "doc_id": row["doc_id"],
            "size": len(text_bytes) + 1,
            "text_crc32": zlib.crc32(text_bytes),
            "law": "rows",
        }
        for row in read_input_rows("documents", folder)
        for text_bytes in [row["text"].encode()]
    ]
    assert_same_rows(result.select(list(expected[0])), expected)
    assert result["grown_shard"].null_count == len(expected)
    assert_balanced(result.to_pylist(), 8)


@given(
    st.dictionaries(st.integers(0, 14), st.integers(1, 50)),
    st.sampled_from([0, 0.1, 4]),
)
def test_clockwise_overflow_skips_only_full_shards(keys_per_arc, slack):
    _, owners = sharding.build_hash_ring(5, virtual_nodes=3)
    transfers = sharding.balance_shard_loads(keys_per_arc, owners, slack)
    loads = Counter()
    assigned_per_arc = Counter()
    for transfer in transfers:
        assert transfer.first_slot == loads[transfer.shard]
        loads[transfer.shard] += transfer.keys
        assigned_per_arc[transfer.arc] += transfer.keys
    assert assigned_per_arc == keys_per_arc
    capacity = (1 + slack) * assigned_per_arc.total() / 5
    for transfer in transfers:
        probe_order = owners[transfer.arc :] + owners
        assert loads[transfer.shard] < capacity + 1
        assert all(
            loads[shard] > capacity - 1.001
            for shard in probe_order[: probe_order.index(transfer.shard)]
        )


def test_keys_map_to_next_ring_node_and_few_move_when_shard_is_added(spark):
    keys_df = spark.range(20_000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("position")
    )
    before_pdf, after_pdf = (
        sharding.assign_shards(keys_df, num_shards).sort("doc_id").toPandas()
        for num_shards in (8, 9)
    )
    node_positions, owners = sharding.build_hash_ring(8)
    assert before_pdf["home_shard"].tolist() == [
        owners[np.argmax(node_positions >= position)]
        for position in before_pdf["position"]
    ]
    assert set(
        after_pdf["home_shard"][after_pdf["home_shard"] != before_pdf["home_shard"]]
    ) == {8}
    assert (before_pdf["shard"] != after_pdf["shard"]).mean() < 0.2
    assert_balanced(after_pdf.to_dict("records"), 9)


@pytest.mark.parametrize("shards", [3, 200])
def test_shards_stay_balanced_with_edge_cases_and_hot_key(spark, shards):
    rows = made_up.EDGE_CASE_DOCUMENTS + [made_up.make_document(7, "again")] * 100
    sharded_rows = rows_of(
        sharding.assign_shards(made_up.corpus(spark, rows, clashing=True), shards)
    )
    made_up.assert_columns_preserved(sharded_rows)
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        (r["doc_id"], r["text"]) for r in rows
    )
    assert_balanced(sharded_rows, shards)


def test_written_shards_are_sorted_by_slot(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharding.write_shards(
        sharding.assign_shards(spark.range(900), 3, key="id"), f"{tmp_path}/shards"
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(300))


def test_hot_key_rows_get_distinct_sort_keys_and_overflow_evenly(spark):
    df = spark.range(0, 6000, 1, 3).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS doc_id"
    )
    assert (
        df.select(sharding._arc_sort_key(xxhash64("doc_id"))).distinct().count() == 6000
    )

    sharded_rows = sharding.assign_shards(df, 8).collect()
    assert sorted(row.id for row in sharded_rows) == list(range(6000))
    assert sorted((row.shard, row.slot) for row in sharded_rows) == [
        divmod(i, 750) for i in range(6000)
    ]
