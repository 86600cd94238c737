"""Ordered operations must match a sequential Python reference, however a series is sliced."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id

from dryspell.operators import features, fire_index, recurrence
from dryspell.operators.recurrence import Recurrence, accumulate
from dryspell.operators.series import (
    MIN_SLICE_ROWS_SETTING,
    SLICES_PER_PARTITION,
    TASK_ROWS_SETTING,
    Series,
)
from dryspell.schemas import READING_LOG
from dryspell.session import get_shuffle_partitions
from tests import by_hand, made_up
from tests.support import assert_same_rows, get_executed_plan, rows_of

SCHEMA = "name string, place bigint, value bigint, factor double, increment double, seed double"


def make_series() -> dict[str, list[dict]]:
    """Generate skewed test series, keyed by name.

    One series holds most rows: a dense burst between ranges so sparse that slices hold only one or two rows.
    """
    rng = random.Random(11)
    positions_by_name = {
        "busy": {*range(5000, 5600), *rng.sample(range(-(10**7), 10**7), 60)},
        "steady": range(0, 900, 10),
        "short": range(5),
        "single": [3],
    }
    return {
        name: [
            {
                "name": name,
                "place": position,
                "value": (
                    None
                    if 5100 < position < 5200
                    else rng.choice([None, rng.randrange(-9, 99)])
                ),
                "factor": rng.choice([1.0] * 60 + [0.5, 0.1, 0.0]),
                "increment": rng.uniform(-30, 40),
                "seed": float(len(name)),
            }
            for position in sorted(positions)
        ]
        for name, positions in positions_by_name.items()
    }


SERIES = make_series()
ROWS = [row for rows in SERIES.values() for row in rows]


@pytest.fixture(params=["whole", "cut"])
def series(request, spark, setting) -> Series:
    setting(MIN_SLICE_ROWS_SETTING, 8 if request.param == "cut" else len(ROWS))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    shuffled_rows = random.Random(5).sample(ROWS, len(ROWS))
    result = Series.of(
        made_up.create_df(spark, shuffled_rows, SCHEMA), ["name"], ["place"]
    )
    assert result.is_cut == (request.param == "cut")
    return result


def test_lag_and_lead_span_multiple_slices(series):
    offsets = {"back_6": -6, "back_1": -1, "on_12": 12}
    shifted = series.shift(
        {name: ("value", offset) for name, offset in offsets.items()}
    )
    expected = [
        row
        | {
            name: rows[i + offset]["value"] if 0 <= i + offset < len(rows) else None
            for name, offset in offsets.items()
        }
        for rows in SERIES.values()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(shifted.to_frame(), expected)


def get_preceding_values(rows: list[dict], index: int) -> list[int]:
    return [row["value"] for row in rows[:index] if row["value"] is not None]


def test_running_aggregates_cover_all_preceding_rows(series):
    actual = series.running(
        {"total": ("sum", "value"), "low": ("min", "value"), "high": ("max", "value")}
    )
    expected = []
    for rows in SERIES.values():
        for i, row in enumerate(rows):
            preceding = get_preceding_values(rows, i)
            aggregates = {"total": sum, "low": min, "high": max}
            expected.append(
                row
                | {
                    name: agg(preceding) if preceding else None
                    for name, agg in aggregates.items()
                }
            )
    assert_same_rows(actual.to_frame(), expected)


def test_look_back_skips_nulls_and_all_null_slices(series):
    expected = [
        row | {"recent": get_preceding_values(rows, i)[::-1][:4]}
        for rows in SERIES.values()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(series.look_back("value", 4, "recent").to_frame(), expected)


def test_runs_are_merged_across_slice_boundaries(series):
    flagged = series.with_columns({"absent": isnull("value")})
    actual_df = flagged.shift({"before": ("absent", -1), "after": ("absent", 1)}).runs(
        "NOT before <=> absent",
        "NOT after <=> absent",
        {"size": ("sum", "1L"), "run_end": ("max", "place")},
    )
    runs = [
        list(run)
        for rows in SERIES.values()
        for _, run in groupby(rows, lambda row: row["value"] is None)
    ]
    expected = [
        {
            "name": run[0]["name"],
            "run_start": run[0]["place"],
            "size": len(run),
            "run_end": run[-1]["place"],
        }
        for run in runs
    ]
    assert_same_rows(actual_df, expected)


def test_recurrences_start_from_seed_and_carry_state_across_slices_and_batches(series):
    input_cols = (col("factor"), col("increment"), col("seed"))
    actual = accumulate(
        series,
        Recurrence("clamped", *input_cols, (0.0, 400.0)),
        Recurrence("free", *input_cols),
    )
    expected = []
    for rows in SERIES.values():
        clamped = unbounded = rows[0]["seed"]
        for row in rows:
            clamped = min(400.0, max(0.0, row["factor"] * clamped + row["increment"]))
            unbounded = row["factor"] * unbounded + row["increment"]
            expected.append(row | {"clamped": clamped, "free": unbounded})
    assert_same_rows(actual.to_frame(), expected)


STEP_STRATEGY = st.tuples(
    st.sampled_from([0.0, 0.1, 0.25, 0.5, 1.0]), st.floats(-6000, 6000)
)


@given(
    st.floats(0, 10_000),
    st.lists(st.lists(STEP_STRATEGY, min_size=1, max_size=12), min_size=1, max_size=6),
)
def test_composed_steps_match_sequential_evaluation(seed, slices):
    bounds = (0.0, 10_000.0)
    value = seed
    expected = []
    composed = []
    for steps in slices:
        expected.append(value)
        for factor, increment in steps:
            value = min(bounds[1], max(bounds[0], factor * value + increment))
        composed.append(
            recurrence._compose_steps(
                [seed, 1.0, 0.0, *bounds], *np.array(steps).T, bounds
            )
        )
    assert recurrence._compute_starting_values(composed) == pytest.approx(
        expected, abs=1e-8
    )


def test_slice_size_is_bounded_for_bursty_data(spark, setting):
    setting(MIN_SLICE_ROWS_SETTING, 100)
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "IF(id < 60000, id, id * id) AS place"
    )
    series = Series.of(df, ["key"], ["place"])
    max_slice_rows = (
        series.rows.groupBy(*series.slice_key).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows <= 90_000 // (
        SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    assert not series.has_pile_up


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "key", ["id % 400", "IF(id % 3 = 0, 0, id % 400)"], ids=["even", "one busy"]
)
def test_shift_scales_partition_count_with_row_count(spark, setting, key):
    setting(MIN_SLICE_ROWS_SETTING, 200)
    setting(TASK_ROWS_SETTING, 1000)
    series = Series.of(
        spark.range(32_000).selectExpr(f"{key} AS key", "id AS place"),
        ["key"],
        ["place"],
    )
    partition_sizes = count_rows_per_partition(
        series.shift({"before": ("place", -1)}).rows.where("before < place")
    )
    assert sum(partition_sizes) == 32_000 - 400 and max(partition_sizes) <= 2500


def test_evenly_spaced_series_need_one_slice_sizing_pass(spark, setting, monkeypatch):
    setting(MIN_SLICE_ROWS_SETTING, 100)
    calls = []
    original_slice_sizes = Series._slice_sizes
    monkeypatch.setattr(
        Series,
        "_slice_sizes",
        lambda *args: calls.append(1) or original_slice_sizes(*args),
    )
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 500 + 1) AS key", "id AS place"
    )
    series = Series.of(df, ["key"], ["place"])
    max_slice_rows = (
        series.rows.groupBy(*series.slice_key).count().agg(F.max("count")).first()[0]
    )
    assert len(calls) == 1 and max_slice_rows <= 90_000 // (
        SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )


def test_many_station_ids_per_code_do_not_require_broadcasting_seeds(spark, setting):
    setting(MIN_SLICE_ROWS_SETTING, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    weather_exprs = [
        "0 AS rain_mm",
        "30 AS temp_max",
        "20 AS temp_min",
        "60 AS humidity",
    ]
    log_df = spark.range(15_000).selectExpr(
        "id AS reading_id",
        "id % 3000 AS station_id",
        "timestamp_seconds(id) AS observed_at",
        *weather_exprs,
    )
    facts = fire_index.build_facts_by_station_code(
        log_df, spark.range(3000).selectExpr("id AS station_id", "'A' AS station_code")
    )
    counts_df = facts.rows.groupBy("nesterov").count()
    assert facts.is_cut and "BroadcastHashJoin [station_id" not in get_executed_plan(
        counts_df
    )
    increment = by_hand.next_index(0, made_up.make_weather())
    assert dict(counts_df.collect()) == {
        by_hand.round_index(increment * hours): 3000 for hours in range(1, 6)
    }


def test_forward_and_backward_aggregates_share_one_shuffle_into_small_partitions(
    spark, setting
):
    setting(TASK_ROWS_SETTING, 1000)
    series = Series.of(
        spark.range(32_000).selectExpr("id % 400 AS key", "id AS place"),
        ["key"],
        ["place"],
    )
    aggregated = series.running({"before": ("max", "place")}).running(
        {"after": ("min", "place")}, backwards=True
    )
    interior_df = aggregated.rows.where("before = place - 400 AND after = place + 400")
    partition_sizes = count_rows_per_partition(interior_df)
    assert sum(partition_sizes) == 32_000 - 800 and max(partition_sizes) <= 2500
    assert get_executed_plan(interior_df).count("- Exchange ") == 1


def test_skew_from_duplicates_is_detected_and_deduplicated(spark, setting):
    setting(MIN_SLICE_ROWS_SETTING, 100)
    df = spark.range(9000).selectExpr(
        "0 AS key", "IF(id % 3 = 0, 4, id) AS place", "id AS version"
    )
    series = Series.of(df, ["key"], ["place"])
    assert series.has_pile_up
    expected_df = df.groupBy("key", "place").agg(F.max("version").alias("version"))
    assert_same_rows(series.keep_latest(["version"]).to_frame(), expected_df)


def make_hourly_facts(spark, overrides_by_station: dict[int, list[dict]]) -> Series:
    rows = [
        made_up.make_weather(**overrides)
        | {"station_id": station_id, "observed_at": made_up.START + hour * made_up.HOUR}
        for station_id, hourly_overrides in overrides_by_station.items()
        for hour, overrides in enumerate(hourly_overrides)
    ]
    return fire_index.with_index(
        Series.of(made_up.create_df(spark, rows, READING_LOG), ["station_id"])
    )


def test_fire_index_decreases_with_rain_and_is_independent_per_station(spark):
    rainfall = [{"rain_mm": rain} for rain in (0, 0, 0, 2, 5, 8, 10, 11, 0, None, 0)]
    facts = rows_of(
        make_hourly_facts(spark, {1: rainfall, 2: rainfall}).rows.sort(
            "station_id", "observed_at"
        )
    )
    expected = [
        509.2996,
        1018.5991,
        1527.8987,
        2037.1982,
        1527.8987,
        891.2742,
        598.4270,
        0,
        509.2996,
        0,
        509.2996,
    ]
    assert [fact["nesterov"] for fact in facts] == expected * 2


def test_rolling_stats_require_full_window_and_constant_values_have_zero_stddev(spark):
    readings = [
        {"temp_min": value, "rain_mm": 0.1} for value in (1, 2, 3, None, 5, 6, 7)
    ]
    rows = rows_of(
        features.with_features(make_hourly_facts(spark, {1: readings})).sort(
            "observed_at"
        )
    )
    assert [row["temp_min_mean_3h"] for row in rows] == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
    ]
    assert [row["temp_min_std_3h"] for row in rows] == [
        None,
        None,
        1,
        None,
        None,
        None,
        1,
    ]
    assert (
        rows[-1]["rain_mm_mean_6h"],
        rows[-1]["rain_mm_std_3h"],
        rows[-1]["rain_mm_std_6h"],
    ) == (0.1, 0, 0)


def test_examples_exclude_first_six_and_last_twelve_facts_per_series(spark):
    examples_df = features.examples(
        make_hourly_facts(spark, {length: [{}] * length for length in (18, 19, 30)})
    )
    assert dict(examples_df.groupBy("station_id").count().collect()) == {19: 1, 30: 12}
