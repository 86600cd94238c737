"""Queries over the bucket of station files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dryspell.forecasting.registry import ModelRegistry
from dryspell.operators import station_files
from dryspell.plans import bronze, refresh
from dryspell.queries import workspace
from dryspell.reports import deliveries
from dryspell.schemas import READING_COLUMNS
from dryspell.sources import bucket
from dryspell.sources.dataset import Dataset
from dryspell.sources.folders import new_folder


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket.archived_objects(Dataset(spark, data_dir).table("station_files"))


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_files.parse_lines(_read_objects(spark, data_dir))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station files into the typed bronze table, accepting or rejecting each file as a whole."""
    bucket_dir = workspace.restore_bucket(Dataset(spark, data_dir))
    warehouse = workspace.new_warehouse(spark)
    bronze.load_bronze(warehouse, bucket.read_bucket(spark, bucket_dir))
    return warehouse.bronze.read().selectExpr("file_path", "line_no", *READING_COLUMNS)


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze load status of every object in the bucket."""
    return workspace.new_warehouse(spark).load_report.replace(
        station_files.load_report(_read_lines(spark, data_dir))
    )


def file_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid cells that prevent their files from loading."""
    return station_files.find_rejected_cells(_read_lines(spark, data_dir))


def file_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's station, time range and number of overlapping files."""
    return deliveries.file_catalog(_read_lines(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and gold for each file."""
    warehouse = workspace.new_warehouse(spark)
    bronze.load_bronze(warehouse, _read_objects(spark, data_dir))
    return deliveries.reconcile_layers(warehouse.bronze.read())


def batch_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse refresh from the station files and return the facts."""
    bucket_dir = workspace.restore_bucket(Dataset(spark, data_dir))
    warehouse = refresh.refresh_warehouse(
        spark, bucket_dir, new_folder(spark, "warehouse")
    )
    return workspace.read_facts_with_stations(warehouse)


def batch_refresh_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse from the station files, train and register a model, and return its validation metrics."""
    bucket_dir = workspace.restore_bucket(Dataset(spark, data_dir))
    models_dir = new_folder(spark, "models")
    warehouse = refresh.refresh_and_train(
        spark, bucket_dir, new_folder(spark, "warehouse"), models_dir
    )
    fact_count = warehouse.facts.read().agg(count("*")).scalar().alias("facts")
    metrics = ModelRegistry(spark, models_dir).metrics.read()
    return metrics.select(
        "horizon",
        fact_count,
        "examples",
        "validation_examples",
        "accuracy",
        "majority_accuracy",
    )


def rebuild_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the station files, replay the readings topic into it, and return the facts."""
    data = Dataset(spark, data_dir)
    warehouse = refresh.rebuild_and_replay(
        spark,
        workspace.restore_bucket(data),
        new_folder(spark, "warehouse"),
        data.replay("reading_messages"),
    )
    return workspace.read_facts_with_stations(warehouse)
