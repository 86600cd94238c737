"""Load station files into the bronze layer."""

import logging

from pyspark.sql import DataFrame

from dryspell.operators import station_files
from dryspell.sources.folders import stage, staging_scope
from dryspell.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_bronze(warehouse: Warehouse, files: DataFrame) -> None:
    """Overwrite the bronze table with the readings from all valid files, and record each file's load status.

    The files are read and parsed once, so the table and the report stay consistent even if the bucket changes.
    """
    with staging_scope(warehouse.spark):
        lines = stage(station_files.parse_lines(files).drop("line"))
        report = warehouse.load_report.replace(station_files.load_report(lines))
        warehouse.bronze.replace(station_files.select_loaded_readings(lines, report))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Objects by outcome: %s", dict(report.groupBy("status").count().collect())
        )
