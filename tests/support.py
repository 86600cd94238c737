"""Helpers for comparing results."""

from collections.abc import Callable
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dryspell.queries.definitions import sql_definition
from dryspell.sources.dataset import TABLE_SCHEMAS


def runs(query: Callable, *datasets: str) -> pytest.MarkDecorator:
    """Run a test once per dataset, with the query's `result` and the dataset's `folder` as fixtures."""
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, dataset) for dataset in datasets]
    )


def read_input_rows(name: str, data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def get_executed_plan(frame: DataFrame) -> str:
    """Execute `frame` and return its final physical plan, excluding the initial AQE plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )


def get_max_rows_scanned(frame: DataFrame) -> int:
    """Execute `frame` and return the output row count of its largest Parquet scan."""
    frame.collect()
    stack = [frame._jdf.queryExecution().executedPlan().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet"):
            row_counts.append(node.metrics().apply("numOutputRows").value())
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return max(row_counts)


@cache
def stated_in_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_definition(name)).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    """Normalize a column type for comparison. Width is ignored because DuckDB may widen integers and their sums."""
    if pa.types.is_decimal(data_type) and data_type.scale:
        return f"{data_type.scale} decimals"
    return (
        "whole"
        if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type)
        else str(data_type).split("<")[0]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that rows and column types match, ignoring row order. Only floating-point columns use a tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(expected, list):
        assert all(row.keys() >= set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert {f.name: _normalize_type(f.type) for f in actual.schema} == {
        f.name: _normalize_type(f.type) for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-8,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )
