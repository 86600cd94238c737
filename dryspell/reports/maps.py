"""Fire danger and forecast reports aggregated on a latitude/longitude grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr

from dryspell.functions import instants, risk
from dryspell.operators.components import find_connected_components
from dryspell.operators.keyed import join_summary
from dryspell.schemas import FORECAST_RISKS, HORIZONS
from dryspell.sources.folders import stage

CELLS_PER_DEGREE = 2
EARTH_RADIUS_KM = 6371
COVERAGE_RADIUS_KM = 100

# Radix used to encode (day, row, column) as a single cell ID. It exceeds the range of either grid coordinate.
_GRID = 4096


def danger_zones(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Group each day's extreme-risk half-degree cells into zones of adjacent cells, including diagonals.

    A zone is identified by its southernmost cell, with ties going to the westernmost. Edges are grouped by day
    when finding connected components.
    """
    station_cells = stations.selectExpr(
        "station_id",
        f"int(floor(latitude * {CELLS_PER_DEGREE})) AS cell_y",
        f"int(floor(longitude * {CELLS_PER_DEGREE})) AS cell_x",
    )
    extreme_risk_days = facts.where(col("risk") == risk.EXTREME_RISK).select(
        "station_id", instants.utc_date().alias("obs_date")
    )
    cell_id_expr = f"(unix_date(obs_date) * {_GRID}L + cell_y + {_GRID // 2}) * {_GRID} + cell_x + {_GRID // 2}"
    cells = stage(
        extreme_risk_days.distinct()
        .join(station_cells, "station_id")
        .groupBy("obs_date", "cell_y", "cell_x")
        .agg(expr("count(*) AS stations"))
        .withColumn("node", expr(cell_id_expr))
    )

    # Checking only the eastern and three northern neighbours yields each adjacent pair exactly once.
    neighbours = ", ".join(
        f"node + {offset}" for offset in (1, _GRID - 1, _GRID, _GRID + 1)
    )
    edges = cells.selectExpr("node AS a", f"explode(array({neighbours})) AS b")
    edges = edges.join(cells.selectExpr("node AS b"), "b", "left_semi")
    zoned = cells.join(
        stage(find_connected_components(edges, gather_by=f"a - pmod(a, {_GRID**2})")),
        "node",
        "left",
    )
    zoned = zoned.withColumn("zone", coalesce("component", "node"))
    return join_summary(
        zoned, zoned.groupBy("zone").agg(expr("count(*) AS zone_cells")), ["zone"]
    ).selectExpr(
        "obs_date",
        "cell_y",
        "cell_x",
        "stations",
        f"int(pmod(zone, {_GRID**2}) DIV {_GRID} - {_GRID // 2}) AS zone_y",
        f"int(pmod(zone, {_GRID}) - {_GRID // 2}) AS zone_x",
        "zone_cells",
    )


def danger_surface(
    facts: DataFrame, stations: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Interpolate each half-degree cell's daily peak index from the stations within `radius_km` of its centre.

    Uses inverse distance weighting (IDW) with power 2. Distances are clamped to a minimum of 1 km.
    """
    peaks = facts.groupBy("station_id", instants.utc_date().alias("obs_date")).agg(
        F.max("nesterov").alias("peak")
    )
    return (
        peaks.join(_cells_within(stations, radius_km), "station_id")
        .groupBy("obs_date", "cell_y", "cell_x")
        .agg(
            expr("count(*) AS stations"),
            expr("sum(weight * peak) / sum(weight) AS estimated_peak"),
        )
        .withColumn("risk", risk.classify("round(estimated_peak, 4)"))
    )


def _cells_within(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return the cells within `radius_km` of each station, with their IDW weights.

    Candidates are limited to the search circle's bounding box, which spans all longitudes if it contains a pole.
    """
    angle = radius_km / EARTH_RADIUS_KM
    num_rows = 180 * CELLS_PER_DEGREE
    num_cols = 360 * CELLS_PER_DEGREE
    dlat = f"{math.degrees(angle)}D"
    dlon = f"IF(abs(latitude) + {dlat} < 90, degrees(asin(least(1, sin({angle}D) / cos(radians(latitude))))), 180)"
    south, north, west, east = (
        f"int(floor(({bound}) * {CELLS_PER_DEGREE}))"
        for bound in (
            f"latitude - {dlat}",
            f"latitude + {dlat}",
            "longitude - width",
            "longitude + width",
        )
    )
    centre_lat, centre_lon = (
        f"(({cell} + 0.5D) / {CELLS_PER_DEGREE})" for cell in ("cell_y", "cell_x")
    )
    haversine = f"""pow(sin(radians({centre_lat} - latitude) / 2), 2)
        + cos(radians({centre_lat})) * cos(radians(latitude)) * pow(sin(radians({centre_lon} - longitude) / 2), 2)"""
    return (
        stations.where("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .selectExpr("station_id", "latitude", "longitude", f"{dlon} AS width")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS cell_y")
        .where(f"cell_y BETWEEN {-num_rows // 2} AND {num_rows // 2 - 1}")
        .selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + {num_cols - 1}))) AS unwrapped",
        )
        .selectExpr(
            "*",
            f"pmod(unwrapped + {num_cols // 2}, {num_cols}) - {num_cols // 2} AS cell_x",
        )
        .selectExpr(
            "*", f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, {haversine}))) AS km"
        )
        .where(f"km <= {radius_km}")
        .selectExpr(
            "station_id", "cell_y", "cell_x", "1 / pow(greatest(km, 1), 2) AS weight"
        )
    )


def forecast_grid(forecasts: DataFrame) -> DataFrame:
    """Return station counts and the highest forecast risk class per one-degree cell and horizon.

    Unrecognised risk labels are treated as unknown.
    """
    stack_args = ", ".join(
        f"{horizon}, {name}" for horizon, name in zip(HORIZONS, FORECAST_RISKS)
    )
    return (
        forecasts.dropna(subset=["latitude", "longitude"])
        .selectExpr(
            "int(floor(latitude)) AS cell_lat",
            "int(floor(longitude)) AS cell_lon",
            f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, risk)",
        )
        .withColumn("severity", risk.severity())
        .groupBy("cell_lat", "cell_lon", "horizon")
        .agg(
            expr("count(*) AS stations"),
            expr("count(severity) AS known_stations"),
            count_if(risk.is_high()).alias("high_stations"),
            risk.from_severity("max(severity)").alias("worst_risk"),
        )
    )
