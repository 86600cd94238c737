"""Station version history and entity resolution across relocations, renames and code changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dryspell.functions import text
from dryspell.operators.components import find_connected_components
from dryspell.operators.keyed import join_summary
from dryspell.operators.series import Series
from dryspell.schemas import FORECAST_KEY, STATION_COLUMNS
from dryspell.sources.folders import stage


def station_history(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the versions of each station code, numbered by first reading time, with the fields that changed."""
    attribute_columns = [name for name in STATION_COLUMNS if name != "station_code"]
    time_ranges = readings.groupBy("station_id").agg(
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )
    versions = (
        Series.of(
            stage(time_ranges.join(stations, "station_id")),
            ["station_code"],
            ["first_at", "station_id"],
        )
        .running({"earlier": ("sum", "1L")})
        .shift(
            {f"previous_{name}": (name, -1) for name in (*attribute_columns, "last_at")}
        )
    )
    changed_fields = text.concat_matching_names(
        {name: f"{name} != previous_{name}" for name in attribute_columns}
    )
    return versions.rows.select(
        "station_id",
        "station_code",
        expr("int(coalesce(earlier, 0) + 1) AS version_no"),
        "first_at",
        "last_at",
        when(col("earlier").isNotNull(), changed_fields).alias("changed_fields"),
        expr("(first_at <= previous_last_at) IS TRUE AS overlaps_previous"),
    )


def identity_groups(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Group station records that are transitively linked by station code or by name within a state.

    Each record links only to the minimum ID with the same code and the minimum ID with the same name, so
    the graph has two edges per record regardless of group size.
    """
    code_edges, name_edges = (
        join_summary(
            stations, stations.groupBy(*key).agg(F.min("station_id").alias("b")), key
        ).selectExpr("station_id AS a", "b")
        for key in (["station_code"], FORECAST_KEY)
    )
    components = find_connected_components(
        code_edges.union(name_edges)
    ).withColumnRenamed("node", "station_id")
    members = stage(
        stations.join(components, "station_id", "left").selectExpr(
            "station_id", "coalesce(component, station_id) AS group_id"
        )
    )
    group_timestamps = (
        readings.join(members, "station_id")
        .select("group_id", "observed_at")
        .distinct()
    )
    counts = (
        members.selectExpr("group_id", "true AS is_member")
        .union(group_timestamps.selectExpr("group_id", "false"))
        .groupBy("group_id")
        .agg(
            expr("count_if(is_member) AS group_size"),
            expr("count_if(NOT is_member) AS group_instants"),
        )
    )
    return join_summary(members, counts, ["group_id"]).select(
        "station_id", "group_id", "group_size", "group_instants"
    )
