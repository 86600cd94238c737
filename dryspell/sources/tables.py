"""Versioned Parquet tables with atomic overwrite, append and upsert.

Spark cannot safely overwrite a Parquet directory while reading from it, and a failure during an overwrite
loses data. Each write therefore goes to a new directory and is committed by a small version file that lists
the table's live directories: a snapshot and a bounded number of deltas. Files are never modified or deleted,
the cost of an upsert is proportional to its changes, and previously read DataFrames stay valid. A table
supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import LongType, StructField, StructType

from dryspell.operators.keyed import latest_per_key, join_summary
from dryspell.sources import folders

# Once there are this many deltas of one kind (append or upsert), the small ones are merged. If the table has
# a key and those deltas reach this fraction of its size, it is compacted into a new snapshot instead.
COMPACT_AFTER_WRITES = 16
COMPACTION_RATIO = 0.1

# Number of recent batch IDs retained for idempotent writes. Replays of older batches are not detected.
MAX_TRACKED_BATCHES = 100

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class FileLayout:
    """Physical layout of a snapshot, which is partitioned on disk by `partition_by`.

    If `gather_by` is set, rows are clustered into files by that SQL expression and sorted by `sort_by`. Spark
    splits large groups across multiple files as needed.
    """

    partition_by: Sequence[str] = ()
    gather_by: str | None = None
    sort_by: Sequence[str] = ()

    def arrange(self, rows: DataFrame) -> DataFrame:
        if not self.gather_by:
            return rows
        cluster_keys = [*self.partition_by, "_group"]
        clustered = (
            rows.selectExpr("*", f"{self.gather_by} AS _group")
            .hint("rebalance", *cluster_keys)
            .drop("_group")
        )
        return clustered.sortWithinPartitions(*self.partition_by, *self.sort_by)


class _Folder(NamedTuple):
    """A data directory. For an upsert, `partitions` lists the snapshot partitions whose rows it may replace."""

    name: str
    kind: str
    partitions: list[str]


class _Version(NamedTuple):
    number: int
    folders: list[_Folder]
    batches: dict[str, str]

    def of_kind(self, kind: str) -> list[str]:
        return [folder.name for folder in self.folders if folder.kind == kind]


def publish_parquet(
    rows: DataFrame, path: str, files: FileLayout = FileLayout()
) -> DataFrame:
    """Publish `rows` to `path` as plain Parquet and return a DataFrame over the written files.

    The data is staged first and then swapped in. Any previously published output is archived in a hidden
    directory next to `path`. Raises `FileExistsError` if `path` contains any other data.
    """
    spark = rows.sparkSession
    path = folders.qualify_path(spark, path)
    if folders.children(spark, path) and not folders.exists(
        spark, f"{path}/{_PUBLISHED_MARKER}"
    ):
        raise FileExistsError(f"{path} holds something that was not published there.")
    parent, _, name = path.rpartition("/")
    staging_path = folders.write_hidden(
        files.arrange(rows), f"{parent}/_{name}-earlier", *files.partition_by
    )
    folders.write_text(spark, f"{staging_path}/{_PUBLISHED_MARKER}", "")
    if folders.exists(spark, path):
        folders.commit_hidden(
            spark, path, f"{parent}/_{name}-earlier/{uuid.uuid4().hex}"
        )
    folders.commit_hidden(spark, staging_path, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


class Table:
    """A versioned table stored at `path`. If `schema` is omitted, it is inferred from the written or stored data.

    `key` is required for upserts. Its columns must be non-null and must determine a row's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        files: FileLayout = FileLayout(),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema: StructType | str | None = schema
        self._files = files
        self._last_seen = _Version(0, [], {})

    def read(self) -> DataFrame:
        """Read the current version. A table with a declared schema is empty until its first write."""
        version = self._current()
        schema = self._resolve_schema()
        dfs = [
            self._scan(names)
            for kind in ("snapshot", "append")
            if (names := version.of_kind(kind))
        ]
        if not dfs:
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            dfs = [self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")]
        rows = reduce(DataFrame.union, dfs)
        if not (upserts := version.of_kind("upsert")):
            return rows

        changes = self._scan(upserts, "_write")
        dfs = [self._newest(changes) if len(upserts) > 1 else changes.drop("_write")]
        if self._files.partition_by:
            affected_partitions = sorted(
                {
                    partition
                    for folder in version.folders
                    for partition in folder.partitions
                }
            )
            dfs.append(rows.where(~self._partition().isin(affected_partitions)))
            rows = rows.where(self._partition().isin(affected_partitions))
        return reduce(
            DataFrame.unionByName, dfs, rows.join(changes, self.key, "left_anti")
        ).selectExpr(*schema.names)

    def replace(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Overwrite the table with `rows`. Like all writes, this returns a DataFrame over the written files."""
        return self._write(rows, "snapshot", batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append rows, whose keys must be new. The write is skipped if `batch` is already committed."""
        return self._write(rows, "append", batch)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within `rows`."""
        return self._write(rows, "upsert", batch)

    def insert_new(self, rows: DataFrame) -> DataFrame:
        """Insert only the rows whose key is not in the table yet. Keys must be unique within `rows`."""
        return self.append(rows.join(self.matching(rows), self.key, "left_anti"))

    def matching(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Semi-join the table with `lookup_df` on the columns `on`, which default to the table key.

        The minimum of each timestamp or date join key is pushed down to the scan to skip files of older rows.
        """
        join_keys = list(on or self.key)
        rows = self.read()
        for name, sql_type in rows.dtypes:
            if name in join_keys and sql_type in ("timestamp", "date"):
                rows = rows.where(col(name) >= lookup_df.agg(F.min(name)).scalar())
        return join_summary(
            rows, lookup_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def has_batch(self, batch: int) -> bool:
        return str(batch) in self._current().batches

    def version(self) -> int:
        """Return the version number, which increases with every commit, or 0 if the table was never written."""
        return self._current().number

    def compact(self) -> None:
        """Compact all deltas into a new snapshot, so reads no longer need to merge them."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the directories the current version no longer references, which a retention job may delete."""
        version = self._current()
        live = {folder.name for folder in version.folders}
        older = (
            name
            for name in folders.children(self.spark, self.path)
            if "0" < name < f"{version.number + 1:010d}"
        )
        return [f"{self.path}/{name}" for name in older if name not in live]

    def _write(self, rows: DataFrame, kind: str, batch: int | None) -> DataFrame:
        self._schema = self._schema or rows.schema
        if committed_folder := self._current().batches.get(str(batch)):
            return self._scan([committed_folder])
        if kind == "snapshot":
            return self._commit(
                rows, kind, [folder.name for folder in self._current().folders], batch
            )
        if len(self._current().of_kind(kind)) >= COMPACT_AFTER_WRITES:
            self._merge_changes(kind)
        return self._commit(rows, kind, [], batch)

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        replaced: Sequence[str],
        batch: int | None = None,
    ) -> DataFrame:
        base_version = self._current()
        number = base_version.number + 1
        name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._resolve_schema()
        ]
        rows = rows.selectExpr(
            *casts, *([f"{number}L AS _write"] if kind == "upsert" else [])
        )
        layout = self._files if kind == "snapshot" else FileLayout()
        layout.arrange(rows).write.parquet(
            f"{self.path}/{name}", partitionBy=list(layout.partition_by)
        )

        written, partitions = self._scan([name]), []
        if kind == "upsert" and self._files.partition_by:
            partitions = [
                row[0] for row in written.select(self._partition()).distinct().collect()
            ]
        retained = [
            folder for folder in base_version.folders if folder.name not in replaced
        ]
        batches = (
            base_version.batches
            if batch is None
            else base_version.batches | {str(batch): name}
        )
        manifest = [
            [*retained, _Folder(name, kind, partitions)],
            list(batches.items())[-MAX_TRACKED_BATCHES:],
        ]
        folders.write_text(self.spark, self._version_file(number), json.dumps(manifest))
        return written

    def _merge_changes(self, kind: str) -> None:
        """Merge recent deltas of `kind`, or compact a keyed table once they reach `COMPACTION_RATIO` of its size.

        To limit write amplification, an older delta is included only if the newer ones total at least half its size.
        """
        version = self._current()
        sizes = {
            name: folders.size_in_bytes(self.spark, f"{self.path}/{name}")
            for name, _, _ in version.folders
        }
        deltas = version.of_kind(kind)
        if self.key and sum(map(sizes.get, deltas)) >= COMPACTION_RATIO * sum(
            sizes.values()
        ):
            return self.compact()
        to_merge = [deltas.pop(), deltas.pop()]
        while deltas and sizes[deltas[-1]] <= 2 * sum(map(sizes.get, to_merge)):
            to_merge.append(deltas.pop())
        rows = (
            self._scan(to_merge)
            if kind == "append"
            else self._newest(self._scan(to_merge, "_write"))
        )
        self._commit(rows, kind, to_merge)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.key, ["_write"]).drop("_write")

    def _partition(self) -> Column:
        return concat_ws("/", *self._files.partition_by)

    def _scan(self, folder_names: Sequence[str], *metadata_columns: str) -> DataFrame:
        schema = StructType(
            [
                *self._resolve_schema(),
                *(StructField(name, LongType()) for name in metadata_columns),
            ]
        )
        paths = [f"{self.path}/{name}" for name in folder_names]
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)

    def _resolve_schema(self) -> StructType:
        if isinstance(self._schema, str):
            self._schema = StructType.fromDDL(self._schema)
        elif self._schema is None:
            if not (live_folders := self._current().folders):
                raise FileNotFoundError(f"No table has been written at {self.path}")
            self._schema = (
                self.spark.read.parquet(f"{self.path}/{live_folders[0].name}")
                .drop("_write")
                .schema
            )
        return self._schema

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _current(self) -> _Version:
        """Return the latest version. Numbers are contiguous, so an exponential search avoids a directory listing."""
        version = self._last_seen
        number, step = version.number, 1
        while folders.exists(self.spark, self._version_file(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * folders.exists(
                self.spark, self._version_file(number + step)
            )
        if number > version.number:
            live_folders, batches = json.loads(
                folders.read_text(self.spark, self._version_file(number))
            )
            version = self._last_seen = _Version(
                number, [_Folder(*folder) for folder in live_folders], dict(batches)
            )
        return version
