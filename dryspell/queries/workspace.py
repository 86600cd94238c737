"""Output locations and shared inputs for queries."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dryspell.forecasting import registry
from dryspell.forecasting.network import Model
from dryspell.operators import features, fire_index, messages
from dryspell.operators.costly import spread
from dryspell.operators.series import Series
from dryspell.plans import gold, silver
from dryspell.schemas import FACT_MEASURES, READING_KEY, STATION_COLUMNS
from dryspell.session import is_local_mode
from dryspell.sources import bucket
from dryspell.sources.database import Database
from dryspell.sources.dataset import Dataset
from dryspell.sources.folders import new_folder
from dryspell.sources.tables import Table
from dryspell.sources.warehouse import Warehouse

ALERT_RECIPIENT = "alerts@example.invalid"
DATABASE_SETTING = "spark.dryspell.databaseUrl"

# Select expressions for the fact value columns in query results.
FACT_VALUE_EXPRS = (*FACT_MEASURES, "double(nesterov) AS nesterov", "risk")


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_folder(spark, "warehouse"))


def new_table(spark: SparkSession, name: str) -> Table:
    return Table(spark, new_folder(spark, name))


def get_database(data: Dataset) -> Database:
    """Return the database set by `spark.dryspell.databaseUrl`, defaulting to in-memory Derby in local mode."""
    if url := data.spark.conf.get(DATABASE_SETTING, None):
        return Database(url)
    if not is_local_mode(data.spark):
        raise ValueError(
            f"Set {DATABASE_SETTING} to the JDBC URL of a database that all executors can reach."
        )
    return Database(
        f"jdbc:derby:memory:gold{uuid.uuid5(uuid.NAMESPACE_URL, data.folder).hex};create=true"
    )


def build_gold_warehouse(data: Dataset) -> Warehouse:
    """Create a warehouse and build its gold star schema from the stored readings."""
    warehouse = new_warehouse(data.spark)
    gold.build_gold_from_log(warehouse, data.readings, data.stations)
    return warehouse


def import_warehouse(data: Dataset, times: DataFrame | None = None) -> Warehouse:
    """Copy the stored silver layer into a writable warehouse and build its gold star schema."""
    warehouse = new_warehouse(data.spark)
    silver.import_silver(warehouse, data.readings, data.stations, times)
    gold.build_gold(warehouse)
    return warehouse


def restore_bucket(data: Dataset) -> str:
    """Unpack the archived station files into a new directory and return its path."""
    bucket_dir = new_folder(data.spark, "bucket")
    bucket.unpack_archive(data.table("station_files"), bucket_dir)
    return bucket_dir


def read_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.facts.read().selectExpr(*READING_KEY, *FACT_VALUE_EXPRS)


def read_facts_with_stations(warehouse: Warehouse) -> DataFrame:
    """Read the facts, replacing `station_id` with the eight station columns."""
    facts_df = warehouse.facts.read().join(warehouse.stations.read(), "station_id")
    return facts_df.selectExpr(*STATION_COLUMNS, "observed_at", *FACT_VALUE_EXPRS)


def facts_by_station(data: Dataset, measures: Sequence[str] = FACT_MEASURES) -> Series:
    return fire_index.build_facts_by_station_id(data.readings, data.stations, measures)


def facts_by_code(data: Dataset, measures: Sequence[str] = FACT_MEASURES) -> Series:
    return fire_index.build_facts_by_station_code(
        data.readings, data.stations, measures
    )


def facts(data: Dataset, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    return facts_by_station(data, measures).to_frame()


def examples(data: Dataset) -> DataFrame:
    return features.examples(facts_by_code(data))


def newest_model(data: Dataset) -> Model:
    return registry.load_latest_model(data.table("model_versions"))


def read_accepted_messages(data: Dataset) -> DataFrame:
    """Parse the archived readings topic as a single batch and return the accepted readings."""
    return messages.accepted_readings(
        messages.parse_readings(spread(data.table("reading_messages"), "msg_offset"))
    )
