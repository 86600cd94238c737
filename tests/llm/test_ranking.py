"""Test prefix sums and rank-based run assignment against plain Python loops."""

import random
import re
from itertools import accumulate

from dryspell.llm.ranking import assign_to_runs, with_exclusive_prefix_sum
from tests.support import get_executed_plan, rows_of


def make_skewed_df(spark, num_rows: int):
    """Create a DataFrame where keys 1, 2 and 3 have one, two and three rows, and key 0 has the rest."""
    key_expr = "coalesce(get(array(1L, 2L, 2L, 3L, 3L, 3L), int(id)), 0) AS key"
    return spark.range(num_rows).selectExpr("id", key_expr, "xxhash64(id) AS draw")


def test_prefix_sum_continues_across_ranges_of_skewed_key(spark):
    df = make_skewed_df(spark, 3000).selectExpr(
        "*", "id % 7 AS value", "IF(key = 0, 2994, key) AS key_rows"
    )
    summed_rows = rows_of(with_exclusive_prefix_sum(df, "key", "value").sort("draw"))
    for key in range(4):
        group_rows = [row for row in summed_rows if row["key"] == key]
        assert [row["before"] for row in group_rows] == list(
            accumulate((row["value"] for row in group_rows[:-1]), initial=0)
        )


def test_assigns_rows_to_thousands_of_runs_with_skewed_sizes(spark):
    sizes = random.Random(5).choices([1, 2, 3, 900], [100, 100, 100, 1], k=4000)
    run_specs = [(3, 1), (1, 1), *((0, size) for size in sizes), (2, 2), (3, 2)]
    runs = [(key, size, run_id) for run_id, (key, size) in enumerate(run_specs)]
    assigned_df = assign_to_runs(
        make_skewed_df(spark, sum(sizes) + 6), runs, ["key", "size", "run"]
    )

    expected = sorted(
        (key, run_id, step) for key, size, run_id in runs for step in range(size)
    )
    assert [
        (row["key"], row["run"], row["step"])
        for row in rows_of(assigned_df.sort("key", "draw"))
    ] == expected
    assert re.search(
        r"BroadcastHashJoin \[key#\w+, _band#", get_executed_plan(assigned_df)
    )
