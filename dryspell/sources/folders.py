"""File system utilities for any Hadoop-compatible storage, and staging in the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dryspell.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_hidden(rows: DataFrame, folder: str, *partition_by: str) -> str:
    """Write `rows` to a new hidden subdirectory of `folder`, which Spark readers ignore, and return its path."""
    hidden = f"{folder}/_pending-{uuid.uuid4().hex}"
    rows.write.parquet(hidden, partitionBy=list(partition_by))
    return hidden


def commit_hidden(spark: SparkSession, hidden: str, path: str) -> None:
    """Commit the output of `write_hidden` by renaming it to `path`, so all files become visible at once."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, hidden)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not publish {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    hidden = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, hidden)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    commit_hidden(spark, hidden, path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. In local mode, it defaults to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="dryspell-")
        _remove_at_exit(spark, folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/dryspell/{purpose}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame,
    compression: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialise `rows` in the shared directory and read them back. `options` are passed to the Parquet writer.

    Staged data survives executor loss, and its size statistics let Spark choose the right join strategy. It is
    deleted when the enclosing `staging_scope` exits or, outside a scope, when the application ends.
    """
    spark = rows.sparkSession
    staging_dir = _staging_folder.get()
    path = (
        f"{staging_dir}/{uuid.uuid4().hex}"
        if staging_dir
        else new_folder(spark, "staged")
    )
    rows.write.options(**(options or {})).parquet(path, compression=compression)
    if not staging_dir:
        _remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so long-running jobs do not accumulate temporary files."""
    staging_dir = new_folder(spark, "staged")
    token = _staging_folder.set(staging_dir)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, truncating lineage but preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
