"""Queries that prepare features, targets and training examples for the forecast model."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.forecasting import scoring
from dryspell.operators import features
from dryspell.operators.series import Series
from dryspell.plans import training
from dryspell.queries import workspace
from dryspell.schemas import READING_KEY, TARGET_RISKS
from dryspell.sources.dataset import Dataset
from dryspell.sources.folders import new_folder

_FACT_ID_COLUMNS = (*READING_KEY, "station_code")


def _build_examples(facts: Series) -> DataFrame:
    return features.examples(facts).selectExpr(
        *_FACT_ID_COLUMNS, *features.FEATURES, *TARGET_RISKS
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's five inputs and their values lagged by 1, 3 and 6 readings."""
    features_df = features.with_features(
        workspace.facts_by_code(Dataset(spark, data_dir))
    )
    return features_df.selectExpr(
        *_FACT_ID_COLUMNS, *features.INPUTS, *features.LAG_FEATURES
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's rolling means and sample standard deviations of the five inputs over 3 and 6 readings."""
    features_df = features.with_features(
        workspace.facts_by_code(Dataset(spark, data_dir))
    )
    return features_df.selectExpr(*_FACT_ID_COLUMNS, *features.ROLLING_FEATURES)


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk class 1, 6 and 12 readings ahead of each fact, as class names and encoded labels."""
    facts = workspace.facts_by_code(Dataset(spark, data_dir), measures=())
    targets_df = features.with_labels(features.with_targets(facts))
    return targets_df.selectExpr(
        *_FACT_ID_COLUMNS, "risk", *TARGET_RISKS, *features.LABELS
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts that have all 40 features and all three targets to the training table."""
    examples = _build_examples(workspace.facts_by_code(Dataset(spark, data_dir)))
    return workspace.new_table(spark, "training_set").replace(examples)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the latest fact per station code, scaled with the latest model's scaler."""
    data = Dataset(spark, data_dir)
    latest_features = features.get_latest_features(workspace.facts_by_code(data))
    scaled_features = scoring.scale_features(
        latest_features, workspace.newest_model(data).scaler
    )
    return scaled_features.selectExpr(
        "station_code", *READING_KEY, "is_complete", *features.FEATURES
    )


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a standard scaler, write the scaled examples, and return the scaler parameters."""
    examples = _build_examples(
        workspace.facts_by_code(Dataset(spark, data_dir)).staged()
    )
    return training.standardise_examples(examples, new_folder(spark, "standardised"))


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible random 80/20 train/validation split and return each example's assignment."""
    examples = _build_examples(workspace.facts_by_code(Dataset(spark, data_dir)))
    split_examples = training.write_split(examples, new_folder(spark, "split_examples"))
    return split_examples.select(*READING_KEY, "is_validation")
