"""Coverage and row count reconciliation reports for station files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dryspell.operators import constraints, station_files
from dryspell.operators.keyed import latest_per_key, join_summary
from dryspell.operators.series import Series
from dryspell.schemas import FILE_PRECEDENCE, STATION_COLUMNS
from dryspell.sources.folders import stage


def file_catalog(lines: DataFrame) -> DataFrame:
    """Return each file's station, time range and number of overlapping files with the same station code.

    A file's overlap count is the number of other files starting at or before its end, minus those ending
    before its start. A sweep line over the start and end events computes this without a self-join.
    """
    periods = stage(station_files.get_file_periods(lines))
    period_key = ["station_code", "first_at", "last_at"]
    boundary_events = (
        periods.where("first_at IS NOT NULL")
        .groupBy(*period_key)
        .agg(expr("count(*) AS files"))
        .selectExpr("*", "stack(2, first_at, false, last_at, true) AS (at, is_end)")
    )
    running_counts = Series.of(
        boundary_events, ["station_code"], ["at", "is_end"]
    ).running(
        {
            "started": ("sum", "IF(is_end, 0, files)"),
            "ended": ("sum", "IF(is_end, files, 0)"),
        }
    )
    overlaps = running_counts.rows.groupBy(*period_key).agg(
        expr("sum(IF(is_end, started - 1, -ended)) AS overlapping_files")
    )
    catalog = join_summary(periods, overlaps, period_key, "left")
    return catalog.selectExpr(
        *periods.columns, "coalesce(overlapping_files, 0) AS overlapping_files"
    )


def reconcile_layers(bronze_df: DataFrame) -> DataFrame:
    """Count the bronze rows per file that are invalid, superseded by another row, or promoted to gold."""
    valid_df = constraints.get_valid_readings(bronze_df)
    deduplicated_df = latest_per_key(
        valid_df, [*STATION_COLUMNS, "observed_at"], FILE_PRECEDENCE
    )
    layers_df = (
        bronze_df.selectExpr("file_path", "'bronze' AS layer")
        .union(valid_df.selectExpr("file_path", "'valid'"))
        .union(deduplicated_df.selectExpr("file_path", "'gold'"))
    )
    return layers_df.groupBy("file_path").agg(
        expr("count_if(layer = 'bronze') AS bronze_rows"),
        expr("count_if(layer = 'bronze') - count_if(layer = 'valid') AS invalid_rows"),
        expr("count_if(layer = 'valid') - count_if(layer = 'gold') AS superseded_rows"),
        expr("count_if(layer = 'gold') AS gold_rows"),
    )
