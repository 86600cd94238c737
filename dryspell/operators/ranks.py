"""Exact quantiles and global row numbers without a single-partition sort."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from dryspell.sources.folders import checkpoint

# `monotonically_increasing_id` stores the row position in this many low bits and the partition ID in the high bits.
_POSITION_BITS = 33
_RANK_BINS = 4096


def value_at_rank(df: DataFrame, value_sql: str, quantile: Fraction) -> int | None:
    """Return the integer `value_sql` at rank `ceil(quantile * n)` among n rows, without sorting them.

    Each pass builds a histogram with a fixed number of bins and narrows the search to the bin containing the rank.
    """
    values = df.selectExpr(f"{value_sql} AS value")
    aggregations = [F.min("value"), F.max("value"), F.count("value")]
    low, high, count = values.agg(*aggregations).first()
    rank = math.ceil(quantile * count)
    while low != high:
        bins = values.where(f"value BETWEEN {low} AND {high}").groupBy(
            expr(f"(value - {low}) DIV {(high - low) // _RANK_BINS + 1}")
        )
        for _, low, high, count in sorted(bins.agg(*aggregations).collect()):
            if rank <= count:
                break
            rank -= count
    return low


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by `order_by`, which must have no ties. The result is sorted in that order.

    Range partitions are sorted and numbered in parallel; only their row counts are collected to the driver.
    """
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partitioned = partitioned.withColumn("_range", shiftright("_id", _POSITION_BITS))
    partition_sizes = sorted(partitioned.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=first)
    offsets = pa.Table.from_pylist(
        [
            {"_range": partition_id, "_start": start}
            for (partition_id, _), start in zip(partition_sizes, starts)
        ],
        pa.schema({"_range": pa.int64(), "_start": pa.int64()}),
    )
    return (
        partitioned.join(broadcast(df.sparkSession.createDataFrame(offsets)), "_range")
        .withColumn(
            output_column, expr(f"_start + (_id - shiftleft(_range, {_POSITION_BITS}))")
        )
        .select(output_column, *df.columns)
    )
