"""Archived random forest model that estimates the Nesterov index from a single weather reading."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from dryspell.schemas import FACT_MEASURES
from dryspell.session import compute_task_count

NUM_TREES = 100

# A single reading is a weak predictor of a cumulative index, so deeper trees are costly for almost no gain.
MAX_DEPTH = 6

# Training caches each row with one sample count per tree, which takes about 20x the row's size on disk.
ROWS_PER_TASK = 400_000


def fit_forest(
    facts_df: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 42,
) -> PipelineModel:
    """Fit a regressor for `nesterov` on facts that have all four measures. The model adds a `predicted` column."""
    regressor = RandomForestRegressor(
        featuresCol="_weather",
        labelCol="nesterov",
        predictionCol="predicted",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(FACT_MEASURES), outputCol="_weather")
    return Pipeline(stages=[assembler, regressor]).fit(
        _repartition_by_row_count(facts_df)
    )


def _repartition_by_row_count(df: DataFrame) -> DataFrame:
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (max_partition_rows or 0) <= ROWS_PER_TASK:
        return df
    return df.repartition(
        compute_task_count(df.sparkSession, total_rows, ROWS_PER_TASK)
    )
