"""Build the gold star schema: facts with the fire-danger index, and dimensions that reuse silver's surrogate keys."""

from pyspark.sql import DataFrame

from dryspell.operators import constraints, dimensions, fire_index, revisions
from dryspell.operators.series import Series
from dryspell.plans.silver import ConstraintViolation
from dryspell.schemas import FACT_MEASURES
from dryspell.session import run_concurrently
from dryspell.sources.tables import Table
from dryspell.sources.warehouse import Warehouse, with_month


def _replace_star_schema(
    warehouse: Warehouse,
    stations: DataFrame,
    times: DataFrame,
    facts: DataFrame,
    fact_table: Table,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dim_station.replace(stations),
        lambda: warehouse.dim_time.replace(times),
        lambda: fact_table.replace(with_month(facts)),
    )


def _replace_gold(
    warehouse: Warehouse,
    stations: DataFrame,
    times: DataFrame,
    facts: DataFrame,
    fact_keys: DataFrame,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: _replace_star_schema(
            warehouse, stations, times, facts, warehouse.facts
        ),
        lambda: warehouse.fact_spans.replace(revisions.compute_spans(fact_keys)),
    )


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild the three gold tables from the warehouse's silver layer."""
    readings = Series.of(warehouse.readings.read(), ["station_id"]).select(
        "time_id", *FACT_MEASURES
    )
    facts = fire_index.with_index(readings).to_frame()
    _replace_gold(
        warehouse,
        warehouse.stations.read(),
        warehouse.times.read(),
        facts,
        warehouse.readings.read(),
    )


def build_gold_from_log(
    warehouse: Warehouse, reading_log: DataFrame, stations: DataFrame
) -> None:
    """Rebuild the three gold tables directly from a reading log, in which later loads supersede earlier ones."""
    times = dimensions.build_time_dimension(
        fire_index.filter_known_stations(reading_log, stations)
    )
    facts = dimensions.with_computed_time_id(
        fire_index.build_facts_by_station_id(reading_log, stations).to_frame()
    )
    _replace_gold(
        warehouse,
        stations,
        times,
        facts,
        fire_index.filter_known_stations(reading_log, stations),
    )


def build_instant_gold(
    warehouse: Warehouse, reading_log: DataFrame, stations: DataFrame
) -> None:
    """Rebuild the archived fact table, whose index is non-cumulative, and both dimensions."""
    times = dimensions.build_time_dimension(
        fire_index.filter_known_stations(reading_log, stations)
    )
    facts = dimensions.with_computed_time_id(
        fire_index.instant_facts(reading_log, stations)
    )
    _replace_star_schema(warehouse, stations, times, facts, warehouse.instant_facts)


def verify_keys(warehouse: Warehouse) -> None:
    """Raise `ConstraintViolation` if any silver reading or fact references a missing station or time."""

    def check_foreign_keys(table: Table, stations: Table, times: Table) -> None:
        if orphan_count := constraints.find_orphans(
            table.read(), stations.read(), times.read()
        ).count():
            raise ConstraintViolation(
                f"{orphan_count} rows of {table.path} lack their station or time"
            )

    run_concurrently(
        warehouse.spark,
        lambda: check_foreign_keys(
            warehouse.readings, warehouse.stations, warehouse.times
        ),
        lambda: check_foreign_keys(
            warehouse.facts, warehouse.dim_station, warehouse.dim_time
        ),
    )
