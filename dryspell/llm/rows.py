"""Shared helpers for identifying, wrapping, materializing and joining document rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from dryspell.operators.components import find_connected_components
from dryspell.operators.keyed import join_summary
from dryspell.sources.folders import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a row key that sorts by id and tolerates null or duplicate ids. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in the struct `row` to avoid name collisions with the working `columns`."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct `row` into top-level columns, adding or replacing `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Stage `df` with zstd compression and clean up its shuffle files, which can be as large as the corpus."""
    conf = df.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def bounded_sample(
    df: DataFrame, column: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `column`. A pre-filter limits each task's output to its share."""
    sample_hash = xxhash64(column)
    return (
        df.where(pmod(sample_hash, lit(max(total_rows, 1))) < 2 * max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def join_annotations(
    texts_df: DataFrame,
    annotations_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join texts to small annotations, at most one per text, using a shuffle hash join to avoid sorting the texts.

    Annotations are never broadcast: they grow with the corpus and take twenty times their staged size in memory.
    """
    return texts_df.join(annotations_df.hint("shuffle_hash"), list(join_keys), how)


def with_component(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node` in `edges_df`. An isolated node is its own component."""
    labelled_df = join_summary(
        df, find_connected_components(edges_df), ["node"], "left"
    )
    return materialize(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )


def concat_binary_sql(array_sql: str) -> str:
    """Return SQL that concatenates an array of binary values. `array_join` needs strings, but the casts are lossless."""
    return f"CAST(array_join(CAST({array_sql} AS ARRAY<STRING>), '') AS BINARY)"
