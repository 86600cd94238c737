"""Entry points for the end-to-end batch pipelines."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from dryspell.forecasting.registry import ModelRegistry
from dryspell.forecasting.training import TrainingSettings
from dryspell.operators import features, fire_index
from dryspell.plans import bronze, gold, silver, training
from dryspell.schemas import READING_KEY
from dryspell.sources import folders
from dryspell.sources.bucket import read_bucket
from dryspell.sources.warehouse import Warehouse
from dryspell.streaming.job import Feed
from dryspell.streaming.warehouse import WarehouseStream

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    """Options for a pipeline run. Rerunning with the same `run_id` resumes at the first incomplete stage.

    `strict` fails the run on invalid rows instead of only quarantining them.
    """

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    strict: bool = False


def _run_stage(
    warehouse: Warehouse,
    options: RefreshOptions,
    stage_name: str,
    stage_fn: Callable[[], object],
) -> None:
    marker_path = f"{warehouse.folder}/finished_stages/{options.run_id}/{stage_name}"
    if not folders.exists(warehouse.spark, marker_path):
        logger.info("Run %s: %s", options.run_id, stage_name)
        stage_fn()
        folders.create(warehouse.spark, marker_path)


def refresh_warehouse(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    options: RefreshOptions | None = None,
) -> Warehouse:
    """Rebuild bronze, silver and gold from a folder of station files. Each stage reads the previous one's output."""
    options = options or RefreshOptions()
    warehouse = Warehouse(spark, warehouse_folder)
    stages = {
        "bronze": lambda: bronze.load_bronze(
            warehouse, read_bucket(spark, input_folder)
        ),
        "silver": lambda: silver.build_silver(
            warehouse, warehouse.bronze.read(), strict=options.strict
        ),
        "gold": lambda: gold.build_gold(warehouse),
        "keys": lambda: gold.verify_keys(warehouse),
    }
    for stage_name, stage_fn in stages.items():
        _run_stage(warehouse, options, stage_name, stage_fn)
    return warehouse


def refresh_and_train(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    model_folder: str,
    options: RefreshOptions | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> Warehouse:
    """Rebuild the warehouse, then train, evaluate and register a forecasting model on its facts."""
    options = options or RefreshOptions()
    warehouse = refresh_warehouse(spark, input_folder, warehouse_folder, options)

    def train() -> None:
        # Newly generated ids are not chronological, so break ties on station code and timestamp by file path.
        lineage = warehouse.readings.read().select(*READING_KEY, "file_path")
        # Force a sort-merge join: lineage rows (one per fact) compress so well that Spark would broadcast millions.
        facts = warehouse.facts.read().join(lineage.hint("merge"), list(READING_KEY))
        input_exprs = (f"double({name}) AS {name}" for name in features.INPUTS)
        facts = folders.stage(facts.selectExpr(*lineage.columns, *input_exprs, "risk"))
        series = fire_index.build_series_by_station_code(
            facts, warehouse.dim_station.read(), ["observed_at", "file_path"]
        )
        training.train_on_random_split(
            series, ModelRegistry(spark, model_folder), settings
        )

    _run_stage(warehouse, options, "training", train)
    return warehouse


def rebuild_and_replay(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    messages: Feed,
    options: RefreshOptions | None = None,
) -> Warehouse:
    """Rebuild the warehouse, then replay the topic into it so that no streamed reading is lost.

    Each rebuild uses its own streaming checkpoint, so the replay starts at the earliest offset.
    """
    options = options or RefreshOptions()
    warehouse = refresh_warehouse(spark, input_folder, warehouse_folder, options)
    WarehouseStream(warehouse, f"{warehouse_folder}/replays/{options.run_id}").catch_up(
        messages
    )
    return warehouse
