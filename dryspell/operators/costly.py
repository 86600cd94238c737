"""Helpers for expensive per-row operations, such as parsing and scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def spread(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition across all cores before expensive parsing. Skip the shuffle if there are enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism, unique_column)


def computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns through a generator, so downstream filters don't re-evaluate them."""
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).selectExpr(
        *passthrough_columns, f"inline_outer(array(struct({', '.join(columns)})))"
    )
