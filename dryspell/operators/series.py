"""Skew-tolerant window operations on ordered series.

A plain window assigns each series to one task, and one station can hold a third of all readings. So an
oversized series is split into slices of consecutive rows, which are processed in parallel. State that
crosses a slice boundary (a few boundary rows, or one aggregate per slice) is computed separately. Results
never depend on the boundaries, and when no series is oversized each operation is a single plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import TimestampType

from dryspell.operators.keyed import latest_per_key
from dryspell.session import compute_task_count, get_shuffle_partitions
from dryspell.sources.folders import stage

MIN_SLICE_ROWS_SETTING = "spark.dryspell.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Spark sizes tasks by compressed input bytes, but window functions make each row many times wider.
TASK_ROWS_SETTING = "spark.dryspell.rowsPerTask"
DEFAULT_TASK_ROWS = 400_000

# A slice may hold a quarter of an average shuffle partition, so at most 4 per partition can be oversized.
SLICES_PER_PARTITION = 4

# Regardless of cluster size, a slice may hold 1 / MAX_SLICES of all rows. This bounds the list of slices to split,
# which is the only table this module collects and broadcasts.
MAX_SLICES = 65_536

# A slice that is still oversized after the first split contains a burst, and is split into at least this many ranges.
BURST_PIECES = 16

# The column holding the start position of a row's slice, and its sentinel value for an unsliced series.
SLICE_COLUMN = "_slice"
_UNSLICED_ID = f"{-(2**63)}L"
IS_SLICED = f"{SLICE_COLUMN} != {_UNSLICED_ID}"

_IS_FIRST_OF_TASK = f"monotonically_increasing_id() % {2**33} = 0"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# An aggregate function that can merge its own partial results ("sum", "min" or "max"), and its SQL argument.
AggregateSpec = tuple[str, str]


@dataclass(frozen=True)
class Series:
    """A DataFrame treated as one ordered series per key.

    Use `Series.of` unless the series length has a known bound, such as one row per day. `is_cut` is true
    if any series is split into slices; the rows then have a slice column. `has_pile_up` is true if a
    single position exceeds the slice row limit, which is skew that splitting cannot fix. `tasks` is the
    number of partitions to use when one per core is not enough.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_cut: bool = False
    has_pile_up: bool = False
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = ("observed_at",),
    ) -> Series:
        """Count the rows per series and split long series until no slice is oversized.

        Keys must not be null. Slices are ranges of the first `order` column, a timestamp or an integer.
        Counting scans only that column and the key, and only once if the long series are evenly spaced.
        """
        spark = rows.sparkSession
        is_timestamp = isinstance(rows.schema[order[0]].dataType, TimestampType)
        position = f"unix_micros({order[0]})" if is_timestamp else order[0]
        row_limit = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))

        series = cls(rows, key, order)
        observation = Observation()
        slice_stats = series._slice_sizes(position).observe(
            observation, F.sum("_rows").alias("rows")
        )
        # Spark may drop the observation if the result is empty, so also keep the first row of each task.
        oversized = _collect_largest(
            slice_stats, f"_rows > {row_limit} OR {_IS_FIRST_OF_TASK}", MAX_SLICES
        )
        total_rows = observation.get["rows"] if oversized.num_rows else 0

        num_tasks = compute_task_count(spark, total_rows, rows_per_task)
        if num_tasks > spark.sparkContext.defaultParallelism:
            series = replace(series, tasks=num_tasks)
        max_slices = min(
            SLICES_PER_PARTITION * max(get_shuffle_partitions(spark), num_tasks),
            MAX_SLICES,
        )
        row_limit = max(row_limit, total_rows // max_slices)
        oversized = oversized.filter(pc.field("_rows") > row_limit)
        while (
            splittable := oversized.filter(pc.field("_first") < pc.field("_last"))
        ).num_rows:
            series = series._cut(splittable, position, row_limit)
            if all(
                _is_evenly_spaced(stats, row_limit) for stats in splittable.to_pylist()
            ):
                oversized = oversized.filter(pc.field("_first") == pc.field("_last"))
            else:
                oversized = _collect_largest(
                    series._slice_sizes(position), f"_rows > {row_limit}", max_slices
                )
        return replace(series, has_pile_up=oversized.num_rows > 0)

    def _slice_sizes(self, position: str) -> DataFrame:
        agg_funcs = {
            "_first": "min",
            "_last": "max",
            "_mean": "avg",
            "_variance": "var_pop",
        }
        return self.rows.groupBy(*self.slice_key).agg(
            F.expr("count(*) AS _rows"),
            *_aggregate_columns(
                {name: (func, position) for name, func in agg_funcs.items()}
            ),
        )

    def _cut(self, slices: pa.Table, position: str, row_limit: int) -> Series:
        """Split the given slices into equal-width ranges that average at most half of `row_limit` rows."""
        widths = []
        for stats in slices.select(["_rows", "_first", "_last"]).to_pylist():
            num_ranges = max(
                2 * stats["_rows"] // row_limit + 1, BURST_PIECES if self.is_cut else 1
            )
            widths.append((stats["_last"] - stats["_first"]) // num_ranges + 1)
        splits = slices.select(self.slice_key).append_column(
            "_width", pa.array(widths, pa.int64())
        )
        rows = self.rows.join(
            broadcast(self.rows.sparkSession.createDataFrame(splits)),
            self.slice_key,
            "left",
        )
        slice_start = f"greatest({SLICE_COLUMN if self.is_cut else _UNSLICED_ID}, {position} - pmod({position}, _width)) AS {SLICE_COLUMN}"
        return replace(
            self,
            rows=rows.selectExpr(*self.to_frame().columns, slice_start),
            is_cut=True,
        )

    @property
    def slice_key(self) -> list[str]:
        return [*self.key, SLICE_COLUMN] if self.is_cut else list(self.key)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN)

    def with_rows(self, rows: DataFrame) -> Series:
        """Return a copy backed by the derived `rows`, which must keep the key, order and slice columns."""
        return replace(self, rows=rows)

    def staged(self) -> Series:
        """Materialize the series so that repeated reads do not recompute it."""
        return self.with_rows(stage(self.rows))

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        return self.with_rows(self.rows.withColumns(dict(columns)))

    def where(self, condition: Column | str) -> Series:
        return self.with_rows(self.rows.where(condition))

    def select(self, *columns: str) -> Series:
        """Select the given columns along with the key, order and slice columns."""
        return self.with_rows(
            self.rows.select(*dict.fromkeys([*self.slice_key, *self.order, *columns]))
        )

    def regroup(self, key: Sequence[str], order: Sequence[str]) -> Series:
        """Change the key and order, reusing the slices. Each new series must be a subset of an original one."""
        return replace(self, key=key, order=order)

    def _shuffled(self) -> DataFrame:
        return (
            self._window_rows if self.tasks else self.rows.repartition(*self.slice_key)
        )

    @property
    def _window_rows(self) -> DataFrame:
        """The input for per-slice windows. Spark skips the shuffle if the rows are already partitioned this way."""
        return (
            self.rows.repartition(self.tasks, *self.slice_key)
            if self.tasks
            else self.rows
        )

    def sorted_slices(self, slice_state: DataFrame | None = None) -> DataFrame:
        """Partition the rows by slice, left join `slice_state` if given, and sort within partitions."""
        rows = self._shuffled()
        if slice_state is not None:
            rows = rows.join(slice_state, self.slice_key, "left")
        return rows.sortWithinPartitions(*self.slice_key, *self.order)

    def keep_latest(self, precedence: Sequence[str]) -> Series:
        """Deduplicate on the key and order columns, keeping the row with the greatest `precedence` values.

        This shares its shuffle with the next window operation, unless the duplicates are so skewed that
        they must be reduced before the shuffle.
        """
        if self.has_pile_up:
            return self.with_rows(
                latest_per_key(self.rows, [*self.slice_key, *self.order], precedence)
            )
        window = _window_spec(
            self.slice_key, [*self.order, *(f"{column} DESC" for column in precedence)]
        )
        is_duplicate = " AND ".join(
            f"{column} <=> lag({column}) OVER ({window})" for column in self.order
        )
        flagged = self._shuffled().selectExpr("*", f"{is_duplicate} AS _is_copy")
        return self.with_rows(flagged.where("NOT _is_copy").drop("_is_copy"))

    def shift(self, shifts: Mapping[str, tuple[str, int]]) -> Series:
        """Add lag and lead columns given as `{name: (column, offset)}`. Negative offsets read earlier rows."""

        def shift_exprs(window: str) -> list[str]:
            return [
                f"{_lag_or_lead(*spec)} OVER ({window}) AS {name}"
                for name, spec in shifts.items()
            ]

        def has_neighbours(before: int, after: int) -> str:
            checks = (
                f"{_lag_or_lead('true', offset)} OVER ({self._in_slice})"
                for offset in (-before, after)
            )
            return f"coalesce({' AND '.join(checks)}, NOT {IS_SLICED})"

        rows = self._window_rows
        if not self.is_cut:
            return self.with_rows(rows.selectExpr("*", *shift_exprs(self._in_slice)))

        # Recompute rows whose offsets cross a slice boundary, using a window over only the boundary rows.
        offsets = [0, *(offset for _, offset in shifts.values())]
        offset_span = max(offsets) - min(offsets)
        is_interior = f"{has_neighbours(-min(offsets), max(offsets))} AS _settled"
        interior_rows = rows.selectExpr(
            "*", is_interior, *shift_exprs(self._in_slice)
        ).where("_settled")
        boundary_rows = (
            rows.selectExpr(
                "*",
                is_interior,
                f"{has_neighbours(offset_span, offset_span)} AS _far_from_cuts",
            )
            .where("NOT _far_from_cuts")
            .drop("_far_from_cuts")
        )
        recomputed = boundary_rows.selectExpr(
            "*", *shift_exprs(_window_spec(self.key, self.order))
        ).where("NOT _settled")
        return self.with_rows(interior_rows.unionByName(recomputed).drop("_settled"))

    def running(
        self, totals: Mapping[str, AggregateSpec], backwards: bool = False
    ) -> Series:
        """Add running aggregates over preceding rows (following if `backwards`); null if those have no values."""
        direction = "DESC" if backwards else "ASC"
        window = f"{_window_spec(self.slice_key, [f'{column} {direction}' for column in self.order])} {_PRECEDING_FRAME}"
        rows = self._window_rows.selectExpr(
            "*",
            *(
                f"{func}({expr}) OVER ({window}) AS {name}"
                for name, (func, expr) in totals.items()
            ),
        )
        if not self.is_cut:
            return self.with_rows(rows)

        slice_totals = (
            self.rows.where(IS_SLICED)
            .groupBy(*self.slice_key)
            .agg(*_aggregate_columns(totals))
        )
        window = f"{self._across_slices} {direction} {_PRECEDING_FRAME}"
        prefix_totals = slice_totals.selectExpr(
            *self.slice_key,
            *(
                f"{func}({name}) OVER ({window}) AS _carried_{name}"
                for name, (func, _) in totals.items()
            ),
        )
        merge_sql = {
            "sum": "coalesce({0} + {1}, {0}, {1})",
            "min": "least({0}, {1})",
            "max": "greatest({0}, {1})",
        }
        combined = {
            name: F.expr(merge_sql[func].format(name, f"_carried_{name}"))
            for name, (func, _) in totals.items()
        }
        joined = rows.join(prefix_totals, self.slice_key, "left")
        return self.with_rows(joined.withColumns(combined).select(*rows.columns))

    def look_back(self, column: str, count: int, output_column: str) -> Series:
        """Add an array of the last `count` non-null values of `column` before each row, newest first."""

        def lag_array_sql(expr: str, window: str) -> str:
            lags = (
                f"lag({expr}, {offset}) IGNORE NULLS OVER ({window})"
                for offset in range(1, count + 1)
            )
            return f"array_compact(array({', '.join(lags)}))"

        rows = self._window_rows.selectExpr(
            "*", f"{lag_array_sql(column, self._in_slice)} AS {output_column}"
        )
        if not self.is_cut:
            return self.with_rows(rows)

        latest_values = f"slice(array_compact(array_prepend({output_column}, {column})), 1, {count})"
        tails = (
            rows.selectExpr("*", f"lead(true) OVER ({self._in_slice}) AS _has_next")
            .where(f"{IS_SLICED} AND _has_next IS NULL")
            .selectExpr(
                *self.slice_key,
                f"IF(size({latest_values}) > 0, {latest_values}, NULL) AS _tail",
            )
        )
        prior_values = tails.selectExpr(
            *self.slice_key,
            f"flatten({lag_array_sql('_tail', self._across_slices)}) AS _carried",
        )
        combined = F.expr(
            f"coalesce(slice(concat({output_column}, _carried), 1, {count}), {output_column})"
        )
        joined = rows.join(prior_values, self.slice_key, "left")
        return self.with_rows(
            joined.withColumn(output_column, combined).select(*rows.columns)
        )

    def runs(
        self, starts: str, ends: str, totals: Mapping[str, AggregateSpec]
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into one row with the key, `run_start` and `totals`.

        Every row must belong to a run. `starts` and `ends` are SQL predicates that match the first and
        last row of each run. The first order column must be unique within a series.
        """
        run_start = f"max(IF({starts}, {self.order[0]}, NULL)) OVER ({self._in_slice} {_CUMULATIVE_FRAME})"
        partial_runs = (
            self._window_rows.selectExpr("*", f"{run_start} AS run_start")
            .groupBy(*self.slice_key, "run_start")
            .agg(F.expr(f"bool_or({ends}) AS _ends"), *_aggregate_columns(totals))
        )
        if not self.is_cut:
            return partial_runs.select(*self.key, "run_start", *totals)

        # Each complete run is its own group. Only runs crossing a boundary (at most two per slice) share a group.
        group_key = [*self.key, "_whole_run"]
        window = f"{_window_spec(group_key, [SLICE_COLUMN, 'run_start'])} {_CUMULATIVE_FRAME}"
        return (
            partial_runs.withColumn("_whole_run", F.expr("IF(_ends, run_start, NULL)"))
            .withColumn("run_start", F.expr(f"max(run_start) OVER ({window})"))
            .groupBy(*group_key, "run_start")
            .agg(
                *_aggregate_columns(
                    {name: (func, name) for name, (func, _) in totals.items()}
                )
            )
            .drop("_whole_run")
        )

    @property
    def _in_slice(self) -> str:
        return _window_spec(self.slice_key, self.order)

    @property
    def _across_slices(self) -> str:
        return _window_spec(self.key, [SLICE_COLUMN])


def _collect_largest(slice_stats: DataFrame, condition: str, limit: int) -> pa.Table:
    return slice_stats.where(condition).orderBy(desc("_rows")).limit(limit).toArrow()


def _is_evenly_spaced(stats: Mapping[str, float], row_limit: int) -> bool:
    """Check that the positions' mean and variance look uniform. A burst of `row_limit` rows would distort them."""
    span = stats["_last"] - stats["_first"]
    deviations = (
        (stats["_mean"] - stats["_first"]) / span - 1 / 2,
        stats["_variance"] / span**2 - 1 / 12,
    )
    return max(map(abs, deviations)) <= row_limit / stats["_rows"] / 32


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def _lag_or_lead(expr: str, offset: int) -> str:
    return f"lag({expr}, {-offset})" if offset < 0 else f"lead({expr}, {offset})"


def _aggregate_columns(totals: Mapping[str, AggregateSpec]) -> list[Column]:
    return [
        F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in totals.items()
    ]
