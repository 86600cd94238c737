"""Bronze-to-silver validation rules and referential integrity checks for stored rows."""

from pyspark.sql import DataFrame

from dryspell.functions import instants
from dryspell.operators.costly import computed_once
from dryspell.operators.keyed import join_summary
from dryspell.schemas import HUMIDITY_COLUMNS, REQUIRED_COLUMNS, TIME_KEY

VIOLATIONS_DDL = (
    "violations array<struct<field_name:string,problem:string,bad_value:string>>"
)

_PARSED_COLUMNS = ("_founded", "_obs_date", "_obs_hour")

# Each rule is (field name, problem type, SQL condition that is true on a violation).
_RULES = (
    *((name, "missing", f"{name} IS NULL") for name in REQUIRED_COLUMNS),
    ("founded", "date", "founded IS NOT NULL AND _founded IS NULL"),
    ("obs_date", "date", "obs_date IS NOT NULL AND _obs_date IS NULL"),
    ("obs_hour", "hour", "obs_hour IS NOT NULL AND _obs_hour IS NULL"),
    *(
        (name, "humidity", f"{name} IS NOT NULL AND {name} NOT BETWEEN 0 AND 100")
        for name in HUMIDITY_COLUMNS
    ),
)
_IS_INVALID_SQL = " OR ".join(f"({condition})" for _, _, condition in _RULES)


def _parsed(bronze: DataFrame) -> DataFrame:
    parsed_columns = {
        "_founded": instants.parse_date("founded"),
        "_obs_date": instants.parse_date("obs_date"),
        "_obs_hour": instants.parse_hour("obs_hour", instants.BATCH_HOUR_PATTERN),
    }
    return computed_once(bronze, parsed_columns)


def get_valid_readings(bronze: DataFrame) -> DataFrame:
    """Return rows that pass every rule, with `founded` as a date and `observed_at` replacing the date and hour."""
    valid_df = _parsed(bronze).where(f"NOT ({_IS_INVALID_SQL})")
    typed_columns = {
        "founded": valid_df["_founded"],
        "observed_at": instants.make_utc_timestamp("_obs_date", "_obs_hour"),
    }
    return valid_df.withColumns(typed_columns).drop(*_PARSED_COLUMNS, *TIME_KEY)


def get_invalid_readings(bronze: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, plus a `violations` array of `field_name`, `problem` and `bad_value`."""
    violations_sql = ", ".join(
        f"IF({condition}, struct('{name}' AS field_name, '{problem}' AS problem, "
        f"CAST({name} AS STRING) AS bad_value), NULL)"
        for name, problem, condition in _RULES
    )
    invalid_df = _parsed(bronze).where(_IS_INVALID_SQL)
    return invalid_df.selectExpr(
        "*", f"array_compact(array({violations_sql})) AS violations"
    ).drop(*_PARSED_COLUMNS)


def find_orphans(df: DataFrame, stations: DataFrame, times: DataFrame) -> DataFrame:
    """Return orphan rows, flagged `station_missing` or `time_missing`. Times are joined on `time_id` if present."""
    if "time_id" in df.columns:
        time_key, keyed_df = ["time_id"], df
    else:
        time_key = list(TIME_KEY)
        keyed_df = df.withColumns(
            {"obs_date": instants.utc_date(), "obs_hour": instants.format_utc_time()}
        )
    known_stations = stations.selectExpr("station_id", "true AS _station")
    known_times = times.selectExpr(*time_key, "true AS _time").distinct()
    return (
        join_summary(
            keyed_df.join(known_stations, "station_id", "left"),
            known_times,
            time_key,
            "left",
        )
        .selectExpr(
            *df.columns,
            "_station IS NULL AS station_missing",
            "_time IS NULL AS time_missing",
        )
        .where("station_missing OR time_missing")
    )
