"""Table definitions for a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from dryspell import schemas
from dryspell.functions import instants
from dryspell.operators.revisions import StoredFacts
from dryspell.sources.tables import FileLayout, Table

# The forecast and alert tables survive a rebuild, which reassigns station IDs, so they use natural keys.
# The streaming pipeline records the station code and timestamp of each forecast's source fact.
FORECAST_SOURCE_COLUMNS = ("station_code", "observed_at")
CURRENT_FORECASTS = schemas.build_ddl(schemas.FORECASTS, *FORECAST_SOURCE_COLUMNS)
ALERT_KEY = (*schemas.STATION_COLUMNS, "observed_at")
ALERTS = schemas.build_ddl(
    *ALERT_KEY,
    "nesterov",
    *schemas.FORECAST_RISKS,
    "recipient string",
    "subject string",
    "body string",
)

# The archived index has no upper bound, so it does not fit the decimal column of the current one.
INSTANT_FACTS = schemas.build_ddl(
    *schemas.READING_KEY,
    "time_id",
    *schemas.FACT_MEASURES,
    "nesterov double",
    "risk",
    "obs_month",
)


def with_month(rows: DataFrame) -> DataFrame:
    """Add `obs_month`, the partition column of the reading and fact tables."""
    return rows.withColumn("obs_month", instants.utc_month())


def monthly_file_layout(*sort_by: str) -> FileLayout:
    """Partition by month and cluster by week, which splits up large months and lets time lookups skip files."""
    return FileLayout(
        ["obs_month"],
        gather_by=f"unix_seconds(observed_at) DIV {7 * 86400}",
        sort_by=sort_by,
    )


class Warehouse:
    """Bronze (raw), silver (validated and normalised) and gold (star schema with the fire index) tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

        self.bronze = self._table("bronze_readings", schemas.BRONZE_READINGS)
        self.load_report = self._table(
            "bronze_load_report", schemas.LOAD_REPORT, "file_path"
        )
        self.quarantine = self._table("bronze_quarantine", None)

        self.stations = self._table("silver_stations", schemas.STATIONS, "station_id")
        self.times = self._table("silver_times", schemas.TIMES, "time_id")
        self.readings = self._monthly_table("silver_readings", schemas.SILVER_READINGS)

        self.dim_station = self._table("dim_station", schemas.DIM_STATION, "station_id")
        self.dim_time = self._table("dim_time", schemas.TIMES, "time_id")
        self.facts = self._monthly_table("fact_fire_weather", schemas.FACTS)
        self.fact_spans = self._table("fact_spans", schemas.FACT_SPANS, "station_id")
        self.instant_facts = self._monthly_table(
            "fact_instant_fire_weather", INSTANT_FACTS
        )

        self.forecasts = self._table(
            "station_forecasts", CURRENT_FORECASTS, *schemas.FORECAST_KEY
        )
        self.alerts = self._table("alert_outbox", ALERTS, *ALERT_KEY)

    def stored_facts(self) -> StoredFacts:
        return StoredFacts(self.facts.read(), self.fact_spans.read())

    def _table(self, name: str, schema: str | None, *key: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, key)

    def _monthly_table(self, name: str, schema: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            schemas.READING_KEY,
            monthly_file_layout(*schemas.READING_KEY),
        )
