"""Read buckets of station files as rows of `file_path`, `modified_at`, `size_bytes` and `file_bytes`.

Spark's file sources skip empty objects and names starting with `_` or `.`, and hold the listing on the driver.
This module instead lists and fetches objects on executors using PyArrow file systems, so none are skipped.
"""

import re
import time
import uuid
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dryspell.session import get_shuffle_partitions
from dryspell.sources import folders

# Maximum number of subfolders a listing task traverses. The rest are returned and redistributed across tasks.
FOLDERS_PER_TASK = 256
FILES_PER_TASK = 64

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_LISTING_SCHEMA = "name string, modified_at timestamp, size_bytes bigint"

# Object keys such as `a//b` or `../c` cannot be mapped to a directory tree. Their slashes are escaped in file
# names with this private-use character.
_LITERAL_SLASH = chr(0xF02F)


def read_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return every object under `folder` with its relative path. Content is fetched only for `.csv` objects."""
    root = folders.qualify_path(spark, folder)
    listing = _list_objects(spark, root)
    num_partitions = min(
        listing.count() // FILES_PER_TASK + 1, get_shuffle_partitions(spark)
    )
    return _fetch_objects(listing.repartition(num_partitions, "name"), root)


def watch_bucket(
    spark: SparkSession, folder: str, log: str, every_seconds: float | None = None
) -> Iterator[DataFrame]:
    """Poll for new `.csv` uploads, once or periodically, and yield the stream of all uploads after each poll.

    Uploads are recorded in the `log` folder, so each appears in the stream once. The stream is also yielded before
    the first poll, so uploads logged before a restart never share a micro-batch with later uploads to the same path.
    """
    root = folders.qualify_path(spark, folder)
    folders.create(spark, log)
    log_stream = spark.readStream.schema(_LISTING_SCHEMA).parquet(f"{log}/uploads-*")
    stream = _fetch_objects(
        log_stream.repartition(get_shuffle_partitions(spark), "name"), root
    )
    yield stream
    while True:
        with folders.staging_scope(spark):
            seen = spark.read.schema(_LISTING_SCHEMA).parquet(
                log, recursiveFileLookup=True
            )
            uploads = (
                _list_objects(spark, root)
                .where(r"name RLIKE r'(?i)\.csv\z'")
                .join(seen, seen.columns, "left_anti")
            )
            if not (uploads := folders.stage(uploads)).isEmpty():
                folders.commit_hidden(
                    spark,
                    folders.write_hidden(uploads, log),
                    f"{log}/uploads-{uuid.uuid4().hex}",
                )
        yield stream
        if every_seconds is None:
            return
        time.sleep(every_seconds)


def archived_objects(archive: DataFrame) -> DataFrame:
    """Convert a batch or streaming archive of paths, upload times and bytes to the bucket object schema."""
    return archive.selectExpr(
        "file_path",
        "modified_at",
        "bigint(length(file_bytes)) AS size_bytes",
        "file_bytes",
    )


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Extract an archived bucket into `folder` in parallel, escaping unsafe paths to prevent path traversal."""
    root = folders.qualify_path(archive.sparkSession, folder)
    folders.create(archive.sparkSession, folder)
    file_counts = archive.select("file_path", "file_bytes").mapInArrow(
        partial(_write_files, root=root), "files bigint"
    )
    file_counts.write.format("noop").mode("append").save()


def _list_objects(spark: SparkSession, root: str) -> DataFrame:
    pending = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    listings = []
    while True:
        entries = folders.stage(
            pending.mapInArrow(
                partial(_list_folders, root=root),
                f"{_LISTING_SCHEMA}, is_folder boolean",
            )
        )
        listings.append(entries.where("NOT is_folder").drop("is_folder"))
        if entries.where("is_folder").isEmpty():
            return reduce(DataFrame.union, listings)
        pending = (
            entries.where("is_folder")
            .select("name")
            .repartition(get_shuffle_partitions(spark), "name")
        )


def _fetch_objects(listing: DataFrame, root: str) -> DataFrame:
    objects = listing.mapInArrow(
        partial(_read_files, root=root), f"{_LISTING_SCHEMA}, file_bytes binary"
    )
    return objects.selectExpr(
        f"replace(name, '{_LITERAL_SLASH}', '/') AS file_path", *objects.columns[1:]
    )


def _open_file_system(root: str) -> tuple[FileSystem, str]:
    file_system, base_path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", root), safe=":/@")
    )
    return file_system, base_path.rstrip("/")


def _list_folders(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    (file_system, base_path), num_subfolders = _open_file_system(root), 0
    for batch in batches:
        pending = deque(batch["name"].to_pylist())
        while pending:
            entries = []
            for info in file_system.get_file_info(
                FileSelector(f"{base_path}/{pending.popleft()}".rstrip("/"))
            ):
                name = info.path[len(base_path) + 1 :]
                is_folder = info.type == FileType.Directory
                if is_folder and num_subfolders < FOLDERS_PER_TASK:
                    num_subfolders += 1
                    pending.append(name)
                else:
                    entries.append(
                        dict(
                            zip(
                                _ENTRY_SCHEMA.names,
                                (name, info.mtime, info.size, is_folder),
                            )
                        )
                    )
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Fetch each `.csv` object. Objects deleted since listing get empty content and are reported as not loaded."""
    file_system, base_path = _open_file_system(root)

    def read_bytes(name: str) -> bytes:
        try:
            with file_system.open_input_stream(
                f"{base_path}/{name}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return b""

    for batch in batches:
        for row_index, name in enumerate(batch["name"].to_pylist()):
            content = read_bytes(name) if name.lower().endswith(".csv") else b""
            yield batch.take([row_index]).append_column(
                "file_bytes", pa.array([content])
            )


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _open_file_system(root)
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            if {"", ".", ".."} & set(path.split("/")):
                path = path.replace("/", _LITERAL_SLASH)
            parent, _, name = f"{base_path}/{path}".rpartition("/")
            file_system.create_dir(parent)
            # Write to a temporary file so a failed or retried task cannot leave a partial file at the final path.
            temp_path = f"{parent}/.pending-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, f"{parent}/{name}")
        yield pa.record_batch({"files": [len(batch)]})
