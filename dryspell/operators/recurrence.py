"""Clamped linear recurrences over series: `x = clamp(factor * x + increment)` at every row.

Window functions cannot express this, but the steps compose: any sequence of them is equivalent to a single
step with its own factor, increment and bounds. A long series can therefore use a parallel prefix scan instead
of a single task. Each slice is reduced to one step, those few steps are applied in order to compute each
slice's seed, and then all slices are scanned in parallel.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from dryspell.operators.series import IS_SLICED, SLICE_COLUMN, Series

Bounds = tuple[float, float]

# Finite, because a factor of 0 must reset any value (0 * inf is NaN).
_UNBOUNDED: Bounds = (-sys.float_info.max, sys.float_info.max)


@dataclass(frozen=True)
class Recurrence:
    """A clamped linear recurrence whose column expressions must all be non-null.

    `factor` is in [0, 1] and `seed` is the value before the first row of a series.
    """

    name: str
    factor: Column
    increment: Column
    seed: Column
    bounds: Bounds | None = None


def accumulate(
    series: Series, *recurrences: Recurrence, drop: Sequence[str] = ()
) -> Series:
    """Add one column per recurrence, with its value after each row.

    Spark cannot prune columns across the scan, so `drop` lists those needed only to compute the steps.
    """
    bounds = {
        recurrence.name: recurrence.bounds or _UNBOUNDED for recurrence in recurrences
    }
    steps = series.with_columns(
        {
            f"_{param}_{recurrence.name}": getattr(recurrence, param)
            for recurrence in recurrences
            for param in ("factor", "increment", "seed")
        }
    )
    if series.is_cut:
        seeds = {f"_seed_{name}": coalesce(name, f"_seed_{name}") for name in bounds}
        sorted_df = (
            steps.sorted_slices(_compute_slice_seeds(steps, bounds))
            .withColumns(seeds)
            .drop(*bounds)
        )
    else:
        sorted_df = steps.sorted_slices()

    passthrough_schema = series.rows.drop(*drop).schema
    output_schema = StructType(
        [*passthrough_schema, *(StructField(name, DoubleType()) for name in bounds)]
    )
    scan = partial(
        _scan, slice_key=series.slice_key, kept=passthrough_schema.names, bounds=bounds
    )
    return series.with_rows(sorted_df.drop(*drop).mapInArrow(scan, output_schema))


def _compute_slice_seeds(steps: Series, bounds: dict[str, Bounds]) -> DataFrame:
    """Return one row per slice of a sliced series, with the seed values for its scan."""
    slice_key = steps.slice_key
    step_columns = [
        f"_{param}_{name}"
        for name in bounds
        for param in ("factor", "increment", "seed")
    ]
    key_fields = steps.rows.select(*slice_key).schema.fields
    composed_schema = StructType(
        [*key_fields, *(StructField(name, ArrayType(DoubleType())) for name in bounds)]
    )
    seed_schema = StructType(
        [*key_fields, *(StructField(name, DoubleType()) for name in bounds)]
    )

    def propagate_seeds(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by(SLICE_COLUMN)
        result = slices.select(slice_key)
        for name in bounds:
            result = result.append_column(
                name, pa.array(_compute_starting_values(slices[name].to_pylist()))
            )
        return result

    return (
        steps.where(IS_SLICED)
        .select(*step_columns)
        .sorted_slices()
        .mapInArrow(
            partial(_compose_slices, slice_key=slice_key, bounds=bounds),
            composed_schema,
        )
        .groupBy(*steps.key)
        .applyInArrow(propagate_seeds, seed_schema)
    )


def _advance(
    value: float, factors: np.ndarray, increments: np.ndarray, bounds: Bounds
) -> list[float]:
    lower, upper = bounds
    values = []
    for factor, increment in zip(factors.tolist(), increments.tolist()):
        value = factor * value + increment
        value = lower if value < lower else upper if value > upper else value
        values.append(value)
    return values


def _with_slice_starts(
    batches: Iterator[pa.RecordBatch], slice_key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of the rows that start a slice. A slice can span several batches."""
    previous_key = None
    for batch in filter(len, batches):
        key_columns = batch.select(slice_key).columns
        start_mask = np.zeros(len(batch), dtype=bool)
        start_mask[0] = previous_key != [column[0] for column in key_columns]
        for column in key_columns:
            start_mask[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        previous_key = [column[-1] for column in key_columns]
        yield batch, start_mask


def _get_step_arrays(batch: pa.RecordBatch, name: str) -> list[np.ndarray]:
    return [
        batch[f"_{param}_{name}"].to_numpy()
        for param in ("factor", "increment", "seed")
    ]


def _scan(
    batches: Iterator[pa.RecordBatch],
    slice_key: Sequence[str],
    kept: Sequence[str],
    bounds: dict[str, Bounds],
) -> Iterator[pa.RecordBatch]:
    last_values = dict.fromkeys(bounds, 0.0)
    for batch, start_mask in _with_slice_starts(batches, slice_key):
        result = batch.select(kept)
        for name in bounds:
            factors, increments, seeds = _get_step_arrays(batch, name)
            # Apply the first step of each slice to its seed instead of the previous row's value.
            increments = np.where(start_mask, factors * seeds + increments, increments)
            values = _advance(
                last_values[name],
                np.where(start_mask, 0.0, factors),
                increments,
                bounds[name],
            )
            last_values[name] = values[-1]
            result = result.append_column(name, pa.array(values, pa.float64()))
        yield result


def _compose_steps(
    step: list[float], factors: np.ndarray, increments: np.ndarray, bounds: Bounds
) -> list[float]:
    """Compose a slice's `[seed, factor, increment, lower, upper]` with the steps of its next rows."""
    seed, factor, increment, lower, upper = step
    last_reset = np.flatnonzero(factors == 0).max(initial=0)
    factors = factors[last_reset:]
    increments = increments[last_reset:]
    return [
        seed,
        factor * float(factors.prod()),
        _advance(increment, factors, increments, _UNBOUNDED)[-1],
        _advance(lower, factors, increments, bounds)[-1],
        _advance(upper, factors, increments, bounds)[-1],
    ]


def _compose_slices(
    batches: Iterator[pa.RecordBatch],
    slice_key: Sequence[str],
    bounds: dict[str, Bounds],
) -> Iterator[pa.RecordBatch]:
    keys = []
    composed_steps = {name: [] for name in bounds}
    for batch, start_mask in _with_slice_starts(batches, slice_key):
        for begin, end in pairwise(
            sorted({0, *np.flatnonzero(start_mask).tolist(), len(batch)})
        ):
            segment = batch[begin:end]
            if start_mask[begin]:
                keys.append(segment.select(slice_key).take([0]))
            for name, steps in composed_steps.items():
                factors, increments, seeds = _get_step_arrays(segment, name)
                if start_mask[begin]:
                    steps.append([float(seeds[0]), 1.0, 0.0, *bounds[name]])
                steps[-1] = _compose_steps(steps[-1], factors, increments, bounds[name])
    if keys:
        result = pa.Table.from_batches(keys)
        for name, steps in composed_steps.items():
            result = result.append_column(name, pa.array(steps, pa.list_(pa.float64())))
        yield from result.combine_chunks().to_batches()


def _compute_starting_values(steps: list[list[float]]) -> list[float]:
    values = [steps[0][0]]
    for _, factor, increment, lower, upper in steps[:-1]:
        values.append(min(max(factor * values[-1] + increment, lower), upper))
    return values
