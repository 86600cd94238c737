"""Model inference on feature DataFrames."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode

from dryspell.forecasting.network import HEADS, Model, Scaler
from dryspell.functions import risk
from dryspell.operators.costly import computed_once
from dryspell.operators.features import FEATURES
from dryspell.schemas import FORECAST_RISKS, HORIZONS


def feature_vector() -> Column:
    return expr(f"array({', '.join(FEATURES)})")


def as_matrix(list_array: pa.Array, width: int = len(FEATURES)) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def with_forecasts(df: DataFrame, model: Model) -> DataFrame:
    """Add the predicted class for each horizon. All predictions for a row are null if any feature is null."""
    return _with_forecasts(df, {0: model}, lit(0))


def with_forecasts_by_version(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Like `with_forecasts`, but select each row's model by `model_version`. Predictions are null if none matches."""
    return _with_forecasts(
        df, {model.version: model for model in models}, col("model_version")
    )


def _with_forecasts(
    df: DataFrame, models: dict[int, Model], version_col: Column
) -> DataFrame:
    @arrow_udf(", ".join(f"{name} tinyint" for name in FORECAST_RISKS))
    def predict(vectors: pa.Array, versions: pa.Array) -> pa.Array:
        features = as_matrix(vectors)
        row_versions = versions.to_numpy(zero_copy_only=False)
        is_complete = ~np.isnan(features).any(axis=1)
        codes = np.full((HEADS, len(features)), -1, dtype=np.int8)
        for version, model in models.items():
            mask = is_complete & (row_versions == version)
            if mask.any():
                codes[:, mask] = model.predict(features[mask])
        return pa.StructArray.from_arrays(list(codes), FORECAST_RISKS)

    scored_df = computed_once(df, {"_codes": predict(feature_vector(), version_col)})
    return scored_df.withColumns(
        {name: risk.from_code(f"_codes.{name}") for name in FORECAST_RISKS}
    ).drop("_codes")


def with_high_risk_probabilities(df: DataFrame, model: Model) -> DataFrame:
    """Add `chance_<horizon>h`, the combined predicted probability of the two high-risk classes."""
    output_cols = [f"chance_{horizon}h" for horizon in HORIZONS]
    is_high = np.isin(risk.CLASSES_BY_CODE, risk.HIGH_RISKS)

    @arrow_udf(", ".join(f"{name} double" for name in output_cols))
    def predict_proba(vectors: pa.Array) -> pa.Array:
        logits = model.logits(as_matrix(vectors))
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pa.StructArray.from_arrays(
            list(exp_logits[:, is_high].sum(axis=1) / exp_logits.sum(axis=1)),
            output_cols,
        )

    return (
        computed_once(df, {"_chances": predict_proba(feature_vector())})
        .select("*", "_chances.*")
        .drop("_chances")
    )


def scale_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the feature columns with their standardized values, preserving nulls."""
    params = zip(FEATURES, scaler.mean.tolist(), scaler.scale.tolist())
    return df.withColumns(
        {
            name: expr(f"({name} - ({mean!r}D)) / {scale!r}D")
            for name, mean, scale in params
        }
    )


def compute_feature_statistics(
    df: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute `examples`, `mean`, `deviation`, `lowest`, `highest` and `extra_aggs` per group and feature.

    `deviation` is the population standard deviation and is exactly 0 for constant values. Expressions in
    `extra_aggs` can reference the feature value as `value`.
    """
    names_sql = ", ".join(f"'{name}'" for name in FEATURES)
    return (
        df.select(
            *group_cols, posexplode(feature_vector()).alias("feature_no", "value")
        )
        .groupBy(*group_cols, "feature_no")
        .agg(
            expr("count(*) AS examples"),
            expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr("IF(min(value) = max(value), 0D, stddev_pop(value)) AS deviation"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
            *extra_aggs,
        )
        .withColumn("feature_name", expr(f"array({names_sql})[feature_no]"))
    )
