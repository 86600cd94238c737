"""Skew-resistant running totals and ranks per key that avoid sending all rows of a key to one task."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, value: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add `before`: the sum of `value` over preceding rows with the same `key`, ordered by `draw`, then `tiebreakers`.

    `draw` must be a uniformly distributed bigint, and `key_rows` the key's row count. A key with n rows is split into
    sqrt(n) ranges of `draw`, so neither the window within a range nor the window over the range totals holds much
    more than sqrt(n) rows. `df` is scanned twice and shuffled once.
    """
    bucketed_df = df.withColumn(
        "_range", expr("floor((draw / pow(2, 64) + 0.5) * ceil(sqrt(key_rows)))")
    )
    totals_df = bucketed_df.groupBy(key, "_range").agg(expr(f"sum({value}) AS _total"))
    offsets_df = totals_df.selectExpr(
        key,
        "_range",
        f"sum(_total) OVER (PARTITION BY {key} ORDER BY _range) - _total AS _base",
    )
    window_spec = f"PARTITION BY {key}, _range ORDER BY {', '.join(['draw', *tiebreakers])} ROWS UNBOUNDED PRECEDING"
    return (
        bucketed_df.join(offsets_df, [key, "_range"])
        .withColumn(
            "before", expr(f"_base + sum({value}) OVER ({window_spec}) - {value}")
        )
        .drop("_range", "_base")
    )


def assign_to_runs(
    df: DataFrame,
    runs: Sequence[tuple[int, ...]],
    fields: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Assign the rows of each key, ranked by `draw` and `tiebreakers`, to the runs planned for that key.

    `fields` names the values of a run: its key, its row count, then any extra fields. Each row gets the extra
    fields and `step`, its zero-based offset in the run. The runs are broadcast, so they must not grow with the data.

    A key's ranks are split into as many equal-width bands as it has runs, and a row is joined only to the runs that
    overlap its band. That is at most two on average, even for a hot key with thousands of runs.
    """
    key, count_col, *extra_cols = fields
    key_counts, start_ranks = Counter(), []
    for run_key, run_size, *_ in runs:
        start_ranks.append(key_counts[run_key])
        key_counts[run_key] += run_size
    columns = {name: [run[i] for run in runs] for i, name in enumerate(fields)}
    band_widths = {
        run_key: key_counts[run_key] // num_runs + 1
        for run_key, num_runs in Counter(columns[key]).items()
    }

    spark = df.sparkSession
    key_stats_df = _create_bigint_df(
        spark,
        {
            key: key_counts.keys(),
            "key_rows": key_counts.values(),
            "_width": map(band_widths.get, key_counts),
        },
    )
    run_bands_df = _create_bigint_df(
        spark,
        columns | {"_first": start_ranks, "_width": map(band_widths.get, columns[key])},
    ).selectExpr(
        *fields,
        "_first",
        f"explode(sequence(_first DIV _width, (_first + {count_col} - 1) DIV _width)) AS _band",
    )
    return (
        with_exclusive_prefix_sum(
            df.join(broadcast(key_stats_df), key), key, "1", tiebreakers
        )
        .withColumn("_band", expr("before DIV _width"))
        .join(broadcast(run_bands_df), [key, "_band"])
        .where(f"before >= _first AND before < _first + {count_col}")
        .selectExpr(*df.columns, *extra_cols, "before - _first AS step")
    )


def _create_bigint_df(
    spark: SparkSession, columns: Mapping[str, Iterable[int]]
) -> DataFrame:
    arrays = {
        name: pa.array(list(values), pa.int64()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))
