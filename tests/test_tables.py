"""Test that tables stay consistent across failures and retries, and that staging files are cleaned up."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import upper

from dryspell.sources import folders, tables
from dryspell.sources.tables import FileLayout, Table, publish_parquet
from tests.made_up import create_df
from tests.support import get_executed_plan, get_max_rows_scanned

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/a table", SCHEMA, key=["id"])


@pytest.fixture
def rows(spark):
    return lambda values: create_df(
        spark, [{"id": key, "value": value} for key, value in values.items()], SCHEMA
    )


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_table_is_empty_before_first_write(table, spark, tmp_path):
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert content(table.read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_last_write_wins_per_key_including_null_values(table, rows, spark):
    table.replace(rows({1: "a", 2: "b", 3: "c"}))
    table.append(rows({4: "d"}))
    table.upsert(rows({2: "x", 4: "y", 5: "z"}))
    table.upsert(rows({2: None}))
    table.insert_new(rows({1: "ignored", 5: "ignored", 6: "f"}))
    expected = [(1, "a"), (2, None), (3, "c"), (4, "y"), (5, "z"), (6, "f")]
    assert (
        content(table.read())
        == content(Table(spark, table.path, key=["id"]).read())
        == expected
    )


def test_replace_retains_old_files_and_keeps_earlier_reads_valid(table, rows):
    table.replace(rows({1: "a"}))
    table.upsert(rows({2: "b"}))
    previous_df = table.read()
    table.replace(previous_df.withColumn("value", upper("value")))
    assert content(previous_df) == [(1, "a"), (2, "b")]
    assert content(table.read()) == [(1, "A"), (2, "B")]
    assert len(table.superseded()) == 2


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows, spark):
    table.replace(rows({1: "a"}))
    failing_df = spark.range(1, 9, numPartitions=4).selectExpr(
        "id", "IF(id < 8, 'x', raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, batch=0)
    assert content(table.read()) == [(1, "a")]
    assert not table.has_batch(0)
    table.upsert(rows({1: "b"}), batch=0)
    assert content(table.read()) == [(1, "b")]


def test_append_is_idempotent_per_batch_id(table, rows):
    table.append(rows({1: "first"}), batch=7)
    assert (
        content(table.append(rows({1: "again"}), batch=7))
        == content(table.read())
        == [(1, "first")]
    )


def test_repeated_upserts_are_compacted_into_snapshot(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_WRITES", 3)
    for batch_id in range(5):
        table.upsert(rows({0: str(batch_id), batch_id + 1: "new"}), batch_id)
    assert table.superseded() and table.has_batch(0)
    assert content(table.read()) == [(0, "4"), *((key, "new") for key in range(1, 6))]


@pytest.mark.parametrize("key", [["id"], []])
def test_read_scans_few_directories_after_many_small_writes(
    spark, rows, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_WRITES", 4)
    table = Table(spark, str(tmp_path), SCHEMA, key)
    table.replace(
        spark.range(100, 30_000).selectExpr("id", "sha2(string(id), 256) AS value")
    )
    for batch_id in range(24):
        (table.upsert if key else table.append)(
            rows({batch_id % 5: f"{batch_id:02d}"}), batch_id
        )

    monkeypatch.delattr(folders, "children")
    df = Table(spark, str(tmp_path), SCHEMA, key).read()
    input_dirs = sorted({Path(file).parent.name for file in df.inputFiles()})
    assert len(input_dirs) <= 5 and input_dirs[0].startswith("0000000001-snapshot")
    assert content(df.where("id < 100")) == sorted(
        (n % 5, f"{n:02d}") for n in range(19 if key else 0, 24)
    )


def test_unchanged_partitions_are_scanned_without_merging(spark, tmp_path):
    def make_range_df(start: int, stop: int):
        return spark.range(start, stop).selectExpr(
            "id", f"{start} AS value", "id DIV 10 AS ten"
        )

    table = Table(
        spark,
        str(tmp_path),
        "id bigint, value int, ten int",
        ["id"],
        FileLayout(["ten"]),
    )
    table.replace(make_range_df(0, 30))
    table.upsert(make_range_df(25, 28))
    assert content(table.read()) == [
        (n, 25 if 25 <= n < 28 else 0, n // 10) for n in range(30)
    ]
    assert re.search(
        r"PartitionFilters: \[NOT .*= 2\)", get_executed_plan(table.read())
    )


def test_publish_writes_plain_parquet_on_rerun_and_refuses_to_overwrite_other_data(
    rows, tmp_path
):
    publish_parquet(rows({1: "a", 2: "b"}), f"{tmp_path}/report")
    assert content(publish_parquet(rows({3: "c"}), f"{tmp_path}/report")) == [(3, "c")]
    assert pq.read_table(tmp_path / "report").to_pylist() == [{"id": 3, "value": "c"}]
    with pytest.raises(FileExistsError):
        publish_parquet(rows({4: "d"}), str(tmp_path))


def test_recent_key_lookup_skips_older_files(spark, tmp_path):
    def make_timestamps_df(start: int, stop: int):
        return spark.range(start, stop, 1, 4).selectExpr("timestamp_seconds(id) AS at")

    table = Table(spark, str(tmp_path), "at timestamp", key=["at"])
    table.append(make_timestamps_df(0, 4000))
    table.upsert(make_timestamps_df(3995, 4005))
    matched_df = table.matching(make_timestamps_df(3990, 4010))
    assert matched_df.count() == 15
    assert get_max_rows_scanned(matched_df) <= 1000


def test_staged_files_stay_in_shared_directory_until_scope_exits(spark, rows):
    shared_dir = Path(urlsplit(folders.shared_folder(spark)).path)
    with folders.staging_scope(spark):
        staged_df = folders.stage(rows({1: "a"}))
        files = [Path(urlsplit(uri).path) for uri in staged_df.inputFiles()]
        assert content(staged_df) == [(1, "a")]
        assert all(file.is_relative_to(shared_dir) for file in files)
    assert shared_dir.exists() and not any(file.exists() for file in files)
