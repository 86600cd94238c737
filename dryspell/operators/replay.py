"""Replay messages to reconstruct every intermediate state of each reading's features.

A late message or a correction changes the index and features of existing readings. Using only the final state of
a batch would hide the intermediate states and make alerts depend on batch boundaries.

Each station code's readings are replayed in a single pass in event-time order. The replay maintains a list of
state snapshots, each valid from a given offset. Equal adjacent snapshots are merged, and those that no later
reading needs are evicted, so the list only grows with how far messages are out of order.

A code with too many readings for one task is split into slices that are replayed in parallel. Each starts with
lookback rows: a few rows that produce the same snapshots as replaying all earlier slices. Only compacted rows
are propagated from slice to slice; readings with pending updates are joined to the slices that need them. A slice
affected by too many late messages is replayed in several parts, each covering an offset range.
"""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dryspell.functions import nesterov
from dryspell.operators.features import HISTORY_LENGTH, INPUTS, features_from_history
from dryspell.operators.keyed import join_summary
from dryspell.operators.series import IS_SLICED, SLICE_COLUMN, Series
from dryspell.schemas import FACT_MEASURES, READING_KEY
from dryspell.sources.folders import stage

# Sentinel offset for stored facts, which precede every message.
_STORED_OFFSET = -(2**63)
_MAX_OFFSET = 2**63 - 1
_FIRST_STREAMED_OFFSET = f"min(IF(is_streamed, msg_offset, {_MAX_OFFSET}L))"

_HISTORY_SIZE = HISTORY_LENGTH * len(INPUTS)

_STATE_SCHEMA = pa.schema(
    {
        "station_id": pa.int64(),
        "micros": pa.int64(),
        "msg_offset": pa.int64(),
        "inputs": pa.list_(pa.float64()),
    }
)
_VERSION_SCHEMA = pa.schema(
    {"station_code": pa.string()}
    | dict.fromkeys(
        ("part", "micros", "station_id", "msg_offset", "horizon"), pa.int64()
    )
    | dict.fromkeys(
        ("index_state", "factor", "increment", "lowest", "highest"), pa.float64()
    )
    | {"is_streamed": pa.bool_(), "measures": pa.list_(pa.float64())}
    | dict.fromkeys(("source", "start"), pa.int64())
)
_PART_KEY = ("station_code", "part")
_SOURCE_KEY = ("station_code", "source")
_READING = attrgetter("micros", "station_id")
_SINCE_KEY = attrgetter("since")


class _Version(NamedTuple):
    """A version of a reading, valid from `msg_offset`. No later reading is streamed before the offset `horizon`.

    It comes from slice `source` and is an input to the replay of `part`, which emits the offsets after `start`.
    Its index is `index_state` until the station's first row without one. From then on, each row advances the index
    by a clamped recurrence step.
    """

    station_code: str
    part: int
    micros: int
    station_id: int
    msg_offset: int
    horizon: int
    index_state: float | None
    factor: float
    increment: float
    lowest: float
    highest: float
    is_streamed: bool
    measures: list[float | None]
    source: int = 0
    start: int = _STORED_OFFSET

    def advance(self, index: float) -> float:
        return min(max(self.factor * index + self.increment, self.lowest), self.highest)

    def after(self, earlier: "_Version") -> "_Version":
        """Return a single row whose effect on the station's index equals applying `earlier` and then this row."""
        if self.index_state is not None:
            return self
        if earlier.index_state is not None:
            return self._replace(index_state=self.advance(earlier.index_state))
        return self._replace(
            factor=self.factor * earlier.factor,
            increment=self.factor * earlier.increment + self.increment,
            lowest=self.advance(earlier.lowest),
            highest=self.advance(earlier.highest),
        )


class _StateSnapshot(NamedTuple):
    """Replay state valid from offset `since`: each changed station's index and the most recent readings' inputs."""

    since: int
    indexes: dict[int, float]
    history: tuple[float | None, ...]


def replay_feature_states(stored_facts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return every complete feature vector of each streamed reading, with its key and originating `msg_offset`.

    `messages` are readings with `station_id`, `station_code` and `msg_offset`. `stored_facts` holds the facts as of
    before those messages, with `station_code` and `is_streamed`. It must include the feature history for each code's
    earliest message, all later facts, and each station's last fact before its own earliest message.
    """
    common_columns = ("station_code", *READING_KEY, *FACT_MEASURES)
    versions = stored_facts.selectExpr(
        *common_columns,
        f"{_STORED_OFFSET}L AS msg_offset",
        "is_streamed",
        "index_state",
    ).union(messages.selectExpr(*common_columns, "msg_offset", "true", "double(NULL)"))
    lower, upper = nesterov.CURRENT_RULES.bounds
    derived_columns = {
        "part": expr("0L"),
        "source": expr("0L"),
        "start": lit(_STORED_OFFSET),
        "micros": unix_micros("observed_at"),
        "factor": nesterov.factor(),
        "increment": nesterov.increment(),
        "lowest": lit(float(lower)),
        "highest": lit(float(upper)),
        "measures": array(*(col(name).cast("double") for name in FACT_MEASURES)),
    }
    series = Series.of(
        versions.withColumns(derived_columns).drop("observed_at", *FACT_MEASURES),
        ["station_code"],
        ["micros"],
    )
    parts = (
        _partition_with_lookback(series.rows) if series.is_cut else series.rows
    ).repartition(*_PART_KEY)
    horizon = expr(
        f"{_FIRST_STREAMED_OFFSET} OVER (PARTITION BY station_code, part ORDER BY micros DESC, station_id DESC)"
    )
    states = _in_order(
        parts.withColumn("horizon", greatest(horizon, "start")),
        _PART_KEY,
        _replay_series,
        _STATE_SCHEMA,
    )
    history = array(
        *(struct(*_lagged_inputs(lag + 1)) for lag in range(HISTORY_LENGTH))
    ).alias("_history")
    observed_at = timestamp_micros("micros").alias("observed_at")
    feature_inputs = states.hint("rebalance").select(
        "station_id", observed_at, "msg_offset", *_lagged_inputs(0), history
    )
    return features_from_history(feature_inputs, "_history")


def _lagged_inputs(lag: int) -> list[Column]:
    """Return a state's input columns from `lag` readings earlier (0 is the current reading)."""
    *measures, index = (
        f"inputs[{lag * len(INPUTS) + position}]" for position in range(len(INPUTS))
    )
    values = [*map(expr, measures), nesterov.round_index(index)]
    return [value.alias(name) for name, value in zip(INPUTS, values)]


def _partition_with_lookback(versions: DataFrame) -> DataFrame:
    """Return the rows of each `part`: its slice up to the part's last offset, plus its lookback rows."""
    first_changes = (
        versions.where("index_state IS NULL")
        .groupBy("station_id")
        .agg(F.min("micros").alias("changed_at"))
    )
    valid_index = expr("IF(micros >= changed_at, NULL, index_state)")
    versions = stage(
        join_summary(versions, first_changes, ["station_id"], "left").withColumn(
            "index_state", valid_index
        )
    )

    sliced = versions.where(IS_SLICED).drop("part", "source")
    slices = stage(_summarize_slices(sliced))
    sliced = sliced.join(slices, ["station_code", SLICE_COLUMN])
    lookback_inputs = sliced.where(f"needed_from < {_MAX_OFFSET}L").selectExpr(
        "*", "source AS part", "needed_from AS horizon"
    )
    compacted = stage(_compact_versions(lookback_inputs, _PART_KEY))
    parts = stage(_plan_parts(slices, compacted))
    target_rows = (
        sliced.drop("start")
        .join(parts.withColumnRenamed("target", "source"), list(_SOURCE_KEY))
        .where("msg_offset <= stop")
    )
    union_inputs = [
        versions.where(f"NOT ({IS_SLICED})"),
        target_rows,
        *_lookback_rows(parts, slices, compacted),
    ]
    columns = [name for name in _Version._fields if name != "horizon"]
    return reduce(DataFrame.union, (df.select(*columns) for df in union_inputs))


def _summarize_slices(sliced: DataFrame) -> DataFrame:
    """Return each slice's number (`source`), its offset bounds, and the first streamed offset of any later slice."""
    window_spec = f"PARTITION BY station_code ORDER BY {SLICE_COLUMN}"
    offset_aggs = (
        f"{_FIRST_STREAMED_OFFSET} AS first_streamed",
        "min(msg_offset) AS first",
        "max(msg_offset) AS last",
    )
    slices = sliced.groupBy("station_code", SLICE_COLUMN).agg(*map(expr, offset_aggs))
    return slices.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window_spec})) AS source",
        f"max(last) OVER ({window_spec}) AS last_so_far",
        f"min(first_streamed) OVER ({window_spec} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS needed_from",
    )


def _plan_parts(slices: DataFrame, compacted: DataFrame) -> DataFrame:
    """Assign each `part` a `target` slice and the offsets to replay: (`start`, `stop`], and none before `horizon`."""
    targets = slices.where(f"first_streamed < {_MAX_OFFSET}L").selectExpr(
        "station_code", "source AS target", "first_streamed"
    )
    pairs = targets.join(slices.select(*_SOURCE_KEY, "last"), "station_code")
    late_rows = compacted.join(
        pairs.where("source < target AND last > first_streamed"), list(_SOURCE_KEY)
    )
    late_rows = late_rows.where("msg_offset > first_streamed").select(
        *targets.columns, "msg_offset"
    )
    ranges = Series.of(late_rows, ["station_code", "target"], ["msg_offset"])
    starts = targets.withColumn("start", lit(_STORED_OFFSET))
    if ranges.is_cut:
        split_points = ranges.rows.where(f"{SLICE_COLUMN} > first_streamed").selectExpr(
            *targets.columns, f"{SLICE_COLUMN} - 1"
        )
        starts = starts.union(split_points.distinct())
    return starts.selectExpr(
        "station_code",
        "target",
        "start",
        f"lead(start, 1, {_MAX_OFFSET}L) OVER (PARTITION BY station_code, target ORDER BY start) AS stop",
        "greatest(start, first_streamed) AS horizon",
        "bigint(row_number() OVER (PARTITION BY station_code ORDER BY target, start)) AS part",
    )


def _lookback_rows(
    parts: DataFrame, slices: DataFrame, compacted: DataFrame
) -> list[DataFrame]:
    """Return each part's lookback rows.

    Slices before the first one with pending updates are compacted together; the rest are compacted individually.
    """
    per_slice = stage(
        _compact_versions(compacted.withColumn("horizon", lit(_MAX_OFFSET)), _PART_KEY)
    )
    prefixes = _compact_versions(per_slice, ["station_code"]).withColumn(
        "source", col("part")
    )

    pairs = parts.join(slices, "station_code").where(
        "source < target AND first <= stop"
    )
    prefix_ends = (
        pairs.where("last_so_far <= horizon")
        .groupBy(*_PART_KEY)
        .agg(F.max("source").alias("source"))
    )
    finalized_slices = pairs.where("last_so_far > horizon AND last <= horizon").select(
        *_PART_KEY, "source"
    )
    pending_slices = pairs.where("last > horizon").select(
        *_PART_KEY, "source", "horizon", "stop"
    )
    pending_rows = (
        compacted.drop("part", "horizon")
        .join(pending_slices, list(_SOURCE_KEY))
        .where("msg_offset <= stop")
    )
    return [
        prefixes.drop("part").join(prefix_ends, list(_SOURCE_KEY)),
        per_slice.drop("part").join(finalized_slices, list(_SOURCE_KEY)),
        _compact_versions(pending_rows, [*_PART_KEY, "source"]),
    ]


def _compact_versions(versions: DataFrame, group: Sequence[str]) -> DataFrame:
    return _in_order(
        versions.repartition(*group), group, _compact_slice_prefixes, _VERSION_SCHEMA
    )


def _in_order(
    versions: DataFrame,
    group: Sequence[str],
    walk: Callable[[Iterable[_Version]], Iterator[tuple]],
    result: pa.Schema,
) -> DataFrame:
    """Apply `walk` to each `group` of versions in sorted order. Each group must be within a single partition."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Version(*row)
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        output_rows = (
            row
            for _, series in groupby(rows, attrgetter(*group))
            for row in walk(series)
        )
        for chunk in batched(output_rows, 4096):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=result)

    ordered = versions.select(*_Version._fields).sortWithinPartitions(
        *_PART_KEY, "micros", "station_id", "msg_offset"
    )
    return ordered.mapInArrow(process_groups, from_arrow_schema(result))


def _compact_slice_prefixes(slices: Iterable[_Version]) -> Iterator[_Version]:
    """For each consecutive slice, keyed by `part` and `horizon`, yield the compacted prefix ending with that slice."""
    prefix = []
    for (part, horizon), versions in groupby(slices, attrgetter("part", "horizon")):
        prefix = list(_compact_series(chain(prefix, versions), horizon))
        yield from (
            version._replace(part=part, is_streamed=False) for version in prefix
        )


def _compact_series(series: Iterable[_Version], horizon: int) -> Iterator[_Version]:
    """Compact a series into fewer rows that produce the same snapshots from `horizon` onward.

    A reading is finalized if no message updates it after that offset. The last `HISTORY_LENGTH` finalized readings
    are retained as history, and each run of earlier ones is merged into one row per station. Readings with pending
    updates keep all their versions.
    """
    buffer = deque()
    finalized_count = 0
    compacted = {}
    for _, group in groupby(series, _READING):
        versions = list(group)
        if versions[-1].msg_offset <= horizon:
            versions = [versions[-1]._replace(msg_offset=_STORED_OFFSET)]
            finalized_count = finalized_count + 1
        buffer.append(versions)
        while finalized_count > HISTORY_LENGTH:
            evicted_versions = buffer.popleft()
            if (latest := evicted_versions[-1]).msg_offset == _STORED_OFFSET:
                earlier = compacted.pop(latest.station_id, None)
                compacted[latest.station_id] = (
                    latest.after(earlier) if earlier else latest
                )
                finalized_count -= 1
            else:
                yield from chain(compacted.values(), evicted_versions)
                compacted = {}
    yield from chain(compacted.values(), *buffer)


def _replay_series(series: Iterable[_Version]) -> Iterator[tuple]:
    snapshots = [_StateSnapshot(_STORED_OFFSET, {}, ())]
    seeds = {}
    changed_stations = set()
    for (micros, station_id), group in groupby(series, _READING):
        versions = list(group)
        offsets = [version.msg_offset for version in versions]
        if versions[-1].index_state is None:
            changed_stations.add(station_id)
        elif station_id not in changed_stations:
            seeds[station_id] = versions[0].index_state
        for offset in offsets:
            if (
                position := bisect_right(snapshots, offset, key=_SINCE_KEY)
            ) and snapshots[position - 1].since != offset:
                snapshots.insert(
                    position, snapshots[position - 1]._replace(since=offset)
                )

        first_affected = bisect_left(snapshots, offsets[0], key=_SINCE_KEY)
        updated_snapshots = []
        previous_inputs = None
        for since, indexes, history in snapshots[first_affected:]:
            version, index = versions[bisect_right(offsets, since) - 1], indexes.get(
                station_id, seeds.get(station_id, 0.0)
            )
            if station_id in changed_stations:
                index = version.advance(index)
                indexes = indexes | {station_id: index}
            inputs = (*version.measures, index, *history)
            if version.is_streamed and inputs != previous_inputs:
                previous_inputs = inputs
                if (
                    since > version.start
                    and len(history) == _HISTORY_SIZE
                    and None not in inputs
                ):
                    yield station_id, micros, since, inputs
            if not updated_snapshots or updated_snapshots[-1][1:] != (
                indexes,
                inputs[:_HISTORY_SIZE],
            ):
                updated_snapshots.append(
                    _StateSnapshot(since, indexes, inputs[:_HISTORY_SIZE])
                )
        snapshots[first_affected:] = updated_snapshots
        del snapshots[
            : bisect_right(snapshots, versions[0].horizon, key=_SINCE_KEY) - 1
        ]
