"""Update the index incrementally from stored facts, reading and rewriting only the facts required."""

from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from dryspell.functions import instants
from dryspell.operators import fire_index
from dryspell.operators.keyed import latest_per_key, join_summary
from dryspell.operators.recurrence import accumulate
from dryspell.operators.series import Series
from dryspell.schemas import FACT_MEASURES, READING_KEY
from dryspell.sources.folders import stage

# Initial lookback window for earlier facts. Only stations with too few facts in it are scanned further back.
LOOKBACK_MICROS = 24 * instants.MICROS_PER_HOUR

# Maximum station IDs per period for predicate pushdown; larger sets are filtered by the join instead.
MAX_PUSHED_IDS = 200

# Every scanned row is tested against each period. With many more, the predicate is too large for the JVM to compile.
MAX_PERIODS = 6

_FACT_INPUTS = (*READING_KEY, "time_id", *FACT_MEASURES)


class StoredFacts(NamedTuple):
    """A fact table and the inclusive time bounds (`first_at`, `last_at`) covering each station's facts."""

    rows: DataFrame
    spans: DataFrame


class _Period(NamedTuple):
    """A time range to scan for the stations in `ids`, or for all stations if `ids` is empty."""

    start: int
    end: int
    first_month: date
    last_month: date
    ids: list[int]

    def covering(self, other: "_Period") -> "_Period":
        ids = self.ids + other.ids if self.ids and other.ids else []
        return _Period(
            min(self.start, other.start),
            max(self.end, other.end),
            min(self.first_month, other.first_month),
            max(self.last_month, other.last_month),
            ids if len(ids) <= MAX_PUSHED_IDS else [],
        )

    def condition(self) -> str:
        return (
            f"obs_month BETWEEN DATE'{self.first_month}' AND DATE'{self.last_month}'"
            f" AND observed_at BETWEEN timestamp_micros({self.start}) AND timestamp_micros({self.end})"
            + (
                f" AND station_id IN ({', '.join(map(str, self.ids))})"
                if self.ids
                else ""
            )
        )


def compute_spans(df: DataFrame) -> DataFrame:
    return df.groupBy("station_id").agg(
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )


def extend_spans(spans: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the spans of the stations in `readings`, extended to cover those readings."""
    stored_spans = spans.join(readings, "station_id", "left_semi")
    endpoints = stored_spans.selectExpr(
        "station_id", "explode(array(first_at, last_at)) AS observed_at"
    )
    return compute_spans(endpoints.union(readings.select(*READING_KEY)))


def get_facts_since(
    facts: StoredFacts,
    start_times: DataFrame,
    depth: int,
    series_key: str = "station_id",
) -> DataFrame:
    """Return the facts of each station in `start_times` from its `since` onward, plus the `depth` preceding facts.

    `start_times` has one row per station, and its columns are included in the result. Stations with the same
    `series_key` share their `since`, and the series as a whole gets at least `depth` earlier facts.

    Only periods that can contain those facts are scanned: none for a new station, and the day of its last fact
    for a long-inactive station.
    """
    spans = facts.spans.selectExpr(
        "station_id",
        "unix_micros(first_at) AS _first",
        "unix_micros(last_at) AS _until",
    )
    scan_start = "unix_micros(since)"
    if depth:
        scan_start = f"least({scan_start}, max(_until) OVER (PARTITION BY {series_key})) - {LOOKBACK_MICROS}"
    recent_ranges = stage(
        start_times.join(spans, "station_id").withColumn(
            "_from", expr(f"greatest(_first, {scan_start})")
        )
    )
    matched_facts = _scan(facts.rows, recent_ranges)
    if not depth:
        return matched_facts

    complete_series = (
        matched_facts.where("observed_at < since")
        .groupBy(series_key)
        .count()
        .where(f"count >= {depth}")
    )
    older_ranges = recent_ranges.where("_first < _from").join(
        complete_series, series_key, "left_anti"
    )
    older_ranges = stage(
        older_ranges.withColumns(
            {"_from": col("_first"), "_until": expr("least(_until, _from - 1)")}
        )
    )
    matched_facts = matched_facts.unionByName(_scan(facts.rows, older_ranges))
    # Each fact at or after `since` forms its own group. Negating the ID prevents Spark from reusing the join's
    # partitioning, so it always prunes a station's long history before the shuffle.
    return latest_per_key(
        matched_facts,
        ["-station_id", "IF(observed_at >= since, observed_at, NULL)"],
        ["observed_at"],
        depth,
    )


def _scan(facts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Read each station's facts between its `_from` and `_until`, using partition pruning and file skipping.

    Ranges of similar length that end in the same month form one period, so one long range does not widen the scan
    for all stations. The filters only reduce I/O: the join determines which facts are returned.
    """
    periods = ranges.where("_from <= _until").withColumns(
        {
            "first_month": instants.utc_month("timestamp_micros(_from)"),
            "last_month": instants.utc_month("timestamp_micros(_until)"),
            "length": expr(f"int(log(4, 1 + (_until - _from) / {LOOKBACK_MICROS}))"),
        }
    )
    pushed_id_sql = f"IF(count(*) OVER (PARTITION BY last_month, length) <= {MAX_PUSHED_IDS}, station_id, NULL) AS pushed"
    aggregations = [
        "min(first_month)",
        "min(_from)",
        "max(_until)",
        "collect_list(pushed)",
    ]
    periods = (
        periods.selectExpr("*", pushed_id_sql)
        .groupBy("last_month", "length")
        .agg(*map(expr, aggregations))
    )
    scan_periods = [
        _Period(start, end, first, last, ids)
        for last, _, first, start, end, ids in periods.collect()
    ]
    filters = [period.condition() for period in _merge_periods(scan_periods)]
    joined = facts.where(" OR ".join(filters) or "false").join(ranges, "station_id")
    return joined.where("unix_micros(observed_at) BETWEEN _from AND _until").drop(
        "_first", "_from", "_until"
    )


def _merge_periods(periods: list[_Period]) -> list[_Period]:
    """Merge into at most `MAX_PERIODS` periods that cover the input, starting with the most similar adjacent pair."""
    periods = sorted(periods)
    while len(periods) > MAX_PERIODS:
        distances = [
            later.start - earlier.start + abs(later.end - earlier.end)
            for earlier, later in pairwise(periods)
        ]
        merge_index = distances.index(min(distances))
        periods[merge_index : merge_index + 2] = [
            periods[merge_index].covering(periods[merge_index + 1])
        ]
    return periods


def get_facts_from_seed(facts: StoredFacts, readings: DataFrame) -> DataFrame:
    """Return each station's facts, starting with the last fact before its earliest reading."""
    return get_facts_since(
        facts,
        readings.groupBy("station_id").agg(F.min("observed_at").alias("since")),
        depth=1,
    )


def recompute_changed_facts(facts: StoredFacts, changes: DataFrame) -> DataFrame:
    """Return the facts to upsert after applying `changes`, which must have one row per station and timestamp.

    Each station is recomputed from its last fact before its earliest change. Later facts are returned only
    if their index changes, which usually stops at the next reset or at the upper bound.
    """
    stored_facts = get_facts_from_seed(facts, changes).selectExpr(
        *_FACT_INPUTS,
        "index_state AS _stored_index",
        "observed_at < since AS _is_seed",
        "false AS _is_change",
    )
    combined = stage(
        stored_facts.union(
            changes.selectExpr(*_FACT_INPUTS, "double(NULL)", "false", "true")
        )
    )
    series = Series.of(combined, ["station_id"]).keep_latest(["_is_change"])
    recurrence = fire_index.index_recurrence(
        seed="IF(_is_seed, _stored_index, NULL)", skip="_is_seed"
    )
    return (
        accumulate(series, recurrence)
        .rows.where("_is_change OR index_state != _stored_index")
        .select(*_FACT_INPUTS, "index_state")
        .withColumns(fire_index.published_index_columns())
    )


def compute_appended_facts(facts: StoredFacts, readings: DataFrame) -> DataFrame:
    """Compute facts for readings newer than their station's latest fact, with that fact's index as `seed_index`."""
    latest_facts = fire_index.get_latest_facts(
        get_facts_from_seed(facts, readings), ["index_state", "nesterov"]
    ).selectExpr(
        "station_id",
        "observed_at AS _last_at",
        "index_state AS _seed",
        "double(nesterov) AS seed_index",
    )
    new_readings = join_summary(readings, latest_facts, ["station_id"], "left").where(
        "_last_at IS NULL OR observed_at > _last_at"
    )
    seeded = stage(
        new_readings.selectExpr(
            *_FACT_INPUTS, "_seed", "coalesce(seed_index, 0D) AS seed_index"
        )
    )
    return (
        fire_index.with_index(Series.of(seeded, ["station_id"]), seed="_seed")
        .to_frame()
        .drop("_seed")
    )
