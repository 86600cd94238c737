"""The forecast model's 40 features and three targets. Offsets are measured in rows, not elapsed time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from dryspell.functions import risk
from dryspell.operators.keyed import latest_per_key
from dryspell.operators.series import Series
from dryspell.schemas import FACT_MEASURES, HORIZONS, TARGET_RISKS

INPUTS = (*FACT_MEASURES, "nesterov")
LAGS = (1, 3, 6)
WINDOW_SIZES = (3, 6)

# Number of preceding readings required to compute a reading's features.
HISTORY_LENGTH = max(*LAGS, max(WINDOW_SIZES) - 1)

LAG_FEATURES = tuple(f"{name}_lag_{lag}" for lag in LAGS for name in INPUTS)
ROLLING_FEATURES = tuple(
    f"{name}_{statistic}_{window_size}h"
    for window_size in WINDOW_SIZES
    for name in INPUTS
    for statistic in ("mean", "std")
)
FEATURES = INPUTS + LAG_FEATURES + ROLLING_FEATURES
LABELS = tuple(f"label_{horizon}h" for horizon in HORIZONS)

_LAG_OFFSETS = {
    f"{name}_lag_{lag}": (name, -lag)
    for lag in range(1, HISTORY_LENGTH + 1)
    for name in INPUTS
}
_TARGET_OFFSETS = {
    target: ("risk", horizon) for target, horizon in zip(TARGET_RISKS, HORIZONS)
}


def get_derived_feature_names(input_name: str) -> list[str]:
    """Return the names of the eight features derived from an input."""
    return [
        feature
        for feature in FEATURES
        if feature == input_name or feature.startswith(f"{input_name}_")
    ]


def _cast_inputs_to_double(df: DataFrame) -> DataFrame:
    return df.withColumns({name: expr(f"CAST({name} AS DOUBLE)") for name in INPUTS})


def _with_rolling_statistics(df: DataFrame) -> DataFrame:
    """Compute rolling statistics from each input's lag columns, then drop the lags that aren't features.

    Plain arithmetic propagates nulls, so any missing value makes the result null. Centering on the current
    value makes the standard deviation of a constant window exactly 0.
    """
    mean_exprs, std_exprs = [], []
    for window_size in WINDOW_SIZES:
        for name in INPUTS:
            mean_column = f"{name}_mean_{window_size}h"
            lag_columns = [f"{name}_lag_{lag}" for lag in range(1, window_size)]
            sum_of_deltas = " + ".join(f"({column} - {name})" for column in lag_columns)
            sum_of_squares = " + ".join(
                f"({column} - {mean_column}) * ({column} - {mean_column})"
                for column in (name, *lag_columns)
            )
            mean_exprs.append(
                f"{name} + ({sum_of_deltas}) / {window_size}D AS {mean_column}"
            )
            std_exprs.append(
                f"sqrt(({sum_of_squares}) / {window_size - 1}D) AS {name}_std_{window_size}h"
            )
    helper_columns = [column for column in _LAG_OFFSETS if column not in LAG_FEATURES]
    return (
        df.selectExpr("*", *mean_exprs)
        .selectExpr("*", *std_exprs)
        .drop(*helper_columns)
    )


def _with_shifted_columns(
    facts: Series, extra_offsets: Mapping[str, tuple[str, int]]
) -> DataFrame:
    return (
        facts.with_rows(_cast_inputs_to_double(facts.rows))
        .shift({**_LAG_OFFSETS, **extra_offsets})
        .to_frame()
    )


def with_features(facts: Series) -> DataFrame:
    """Add all features as doubles. A feature is null if its history is too short or contains a null."""
    return _with_rolling_statistics(_with_shifted_columns(facts, {}))


def get_latest_features(facts: Series) -> DataFrame:
    """Return the latest fact in each series with its features and an `is_complete` flag.

    Each task shuffles only the few facts per series needed to compute these features.
    """
    recent_df = latest_per_key(
        facts.to_frame(), facts.key, facts.order, count=HISTORY_LENGTH + 1
    )
    latest_df = latest_per_key(
        with_features(Series(recent_df, facts.key, facts.order)), facts.key, facts.order
    )
    return latest_df.withColumn("is_complete", has_all_features())


def has_all_features() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def features_from_history(df: DataFrame, history_column: str) -> DataFrame:
    """Compute each reading's features from `history_column`, an array of input structs ordered newest first."""
    lag_exprs = [
        f"CAST(get({history_column}, {-offset - 1}).{name} AS DOUBLE) AS {column}"
        for column, (name, offset) in _LAG_OFFSETS.items()
    ]
    return _with_rolling_statistics(
        _cast_inputs_to_double(df).selectExpr("*", *lag_exprs).drop(history_column)
    )


def with_targets(facts: Series) -> DataFrame:
    """Add the risk class at each forecast horizon, or null past the end of the series."""
    return facts.shift(_TARGET_OFFSETS).to_frame()


def with_labels(df: DataFrame) -> DataFrame:
    """Add the encoded class label for each target."""
    return df.withColumns(
        {label: risk.code(target) for label, target in zip(LABELS, TARGET_RISKS)}
    )


def examples(
    facts: Series, extra_offsets: Mapping[str, tuple[str, int]] | None = None
) -> DataFrame:
    """Return the facts with complete features and targets. `extra_offsets` specifies additional shifted columns."""
    shifted_df = _with_shifted_columns(
        facts, {**_TARGET_OFFSETS, **(extra_offsets or {})}
    )
    return _with_rolling_statistics(
        shifted_df.dropna(subset=[*INPUTS, *_LAG_OFFSETS, *TARGET_RISKS])
    )


def with_validation_flag(
    df: DataFrame, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Flag a random `fraction` of rows as `is_validation`. The split depends only on the seed and the fact's key."""
    uniform_hash_sql = (
        f"pmod(xxhash64({seed}L, station_id, observed_at), 1000000) / 1000000D"
    )
    return df.withColumn("is_validation", expr(f"{uniform_hash_sql} < {fraction}D"))
