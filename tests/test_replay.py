"""Tests that replaying a skewed station code in slices yields the same feature states as an unsliced replay."""

import random
from itertools import groupby
from operator import itemgetter

import pytest

from dryspell.operators import replay
from dryspell.operators.features import FEATURES, HISTORY_LENGTH
from dryspell.operators.series import MIN_SLICE_ROWS_SETTING
from dryspell.schemas import FACT_MEASURES
from tests import made_up
from tests.support import get_executed_plan, rows_of

MEASURES = ", ".join(f"{name} double" for name in FACT_MEASURES)
READING_SCHEMA = (
    f"station_code string, station_id bigint, observed_at timestamp, {MEASURES}"
)


def make_backlog(seed: int) -> tuple[list[dict], list[dict]]:
    """Generate facts and messages in which three station IDs share one code.

    The messages include late arrivals and corrections to much older readings.
    """
    rng = random.Random(seed)

    def make_reading(hour: int, code: str = "BUSY") -> dict:
        return {
            "station_code": code,
            "station_id": (1, 1, 2, 1, 3)[hour % 5] if code == "BUSY" else 9,
            "observed_at": made_up.START + hour * made_up.HOUR,
            "rain_mm": rng.choices([0.0, 3.0, 7.0, 20.0, None], [200, 4, 2, 1, 1])[0],
            "temp_max": rng.uniform(-8, 30),
            "temp_min": rng.uniform(-20, -8),
            "humidity": rng.uniform(40, 100),
        }

    stored_facts = [
        make_reading(hour)
        | {"index_state": rng.uniform(0, 900), "is_streamed": hour > 50}
        for hour in range(60)
    ]
    arrivals = [
        (hour + rng.choice([0, 0, 0, 3, 9]), make_reading(hour))
        for hour in range(60, 500)
        if hour % 41
    ]
    arrivals += [
        (arrival_hour, make_reading(rng.randrange(20, arrival_hour)))
        for arrival_hour in range(70, 500, 25)
    ]
    arrivals += [(40 * hour, make_reading(hour, "CALM")) for hour in range(12)]
    return stored_facts, [
        row | {"msg_offset": offset}
        for offset, (_, row) in enumerate(sorted(arrivals, key=itemgetter(0)))
    ]


def get_state_changes(states_df) -> list[tuple]:
    """Deduplicate each reading's consecutive states by rounded features, keeping the first offset of each run."""
    rows = rows_of(states_df.sort("station_id", "observed_at", "msg_offset"))
    state_groups = groupby(rows, itemgetter("station_id", "observed_at", *FEATURES))
    return [(*state, next(group)["msg_offset"]) for state, group in state_groups]


@pytest.mark.parametrize("slice_rows", [10, 120])
def test_slicing_preserves_feature_states(spark, setting, slice_rows):
    stored_facts, messages = make_backlog(slice_rows)
    stored_facts = made_up.create_df(
        spark,
        stored_facts,
        f"{READING_SCHEMA}, index_state double, is_streamed boolean",
    )
    messages = made_up.create_df(
        spark, messages, f"{READING_SCHEMA}, msg_offset bigint"
    )
    unsliced_changes = get_state_changes(
        replay.replay_feature_states(stored_facts, messages)
    )
    assert len(unsliced_changes) > 2 * messages.count()

    setting(MIN_SLICE_ROWS_SETTING, slice_rows)
    sliced_df = replay.replay_feature_states(stored_facts, messages)
    assert get_state_changes(sliced_df) == unsliced_changes
    assert get_executed_plan(sliced_df.select("msg_offset")).count("MapInArrow") == 3


ARRIVAL_ORDERS = {
    "one far ahead": [1199, *range(1199)],
    "one far ahead and one far behind": [1199, *range(1199), 3],
    "newest first": range(1199, -1, -1),
}


@pytest.mark.parametrize("order", ARRIVAL_ORDERS)
def test_skewed_code_is_split_across_tasks_for_any_arrival_order(
    spark, setting, monkeypatch, order
):
    # Synthetic readings with heavy rain every 25 hours.
    messages = [
        {
            "station_code": "BUSY",
            "station_id": 1,
            "observed_at": made_up.START + hour * made_up.HOUR,
            "msg_offset": offset,
        }
        | {
            "rain_mm": 0.0 if hour % 25 else 20.0,
            "temp_max": 20 + hour / 97,
            "temp_min": 9.0,
            "humidity": 60.0,
        }
        for offset, hour in enumerate(ARRIVAL_ORDERS[order])
    ]
    stored_facts = made_up.create_df(
        spark, [], f"{READING_SCHEMA}, index_state double, is_streamed boolean"
    )
    messages = made_up.create_df(
        spark, messages, f"{READING_SCHEMA}, msg_offset bigint"
    )
    unsliced_changes = get_state_changes(
        replay.replay_feature_states(stored_facts, messages)
    )
    original_in_order = replay._in_order
    group_sizes = []

    def record_group_sizes(versions_df, group_columns, *args):
        group_sizes.extend(
            row["count"]
            for row in versions_df.groupBy(*group_columns).count().collect()
        )
        return original_in_order(versions_df, group_columns, *args)

    setting(MIN_SLICE_ROWS_SETTING, 200)
    monkeypatch.setattr(replay, "_in_order", record_group_sizes)
    assert (
        get_state_changes(replay.replay_feature_states(stored_facts, messages))
        == unsliced_changes
    )
    assert max(group_sizes) <= 400


def test_slice_prefix_grows_with_late_messages_not_total_history():
    def make_version(hour: int) -> replay._Version:
        next_slice_start = (hour // 1000 + 1) * 1000
        offset = 4500 if hour == 1234 else hour
        return replay._Version(
            "BUSY",
            next_slice_start,
            hour,
            1,
            offset,
            next_slice_start,
            None,
            1.0,
            2.0,
            0.0,
            9000.0,
            True,
            [],
        )

    prefixes = groupby(
        replay._compact_slice_prefixes(map(make_version, range(6000))),
        lambda row: row.part,
    )
    prefixes = [list(rows) for _, rows in prefixes]
    assert [len(rows) - HISTORY_LENGTH for rows in prefixes] == [1, 3, 3, 3, 1, 1]
    assert (prefixes[0][0].advance(0), prefixes[-1][0].advance(0)) == (
        2 * (1000 - HISTORY_LENGTH),
        9000,
    )
