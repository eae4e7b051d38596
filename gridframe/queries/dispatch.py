"""Queries that estimate dispatch directly from the case inputs."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.jobs.prepare import prepare_tables
from gridframe.keys import HOUR_KEY, UNIT_HOUR_KEY
from gridframe.operators import dispatch, fleet, scenarios, storage, trade
from gridframe.plans.coupled import CoupledDispatch
from gridframe.plans.model import GridModel
from gridframe.sources.tables import Tables
from gridframe.workspace import new_scratch_path


def net_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly demand minus its fixed rooftop output."""
    model = GridModel.from_parquet(spark, data_dir)
    return dispatch.net_load(model.hours_of("load", "must_run"))


def merit_order_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's hourly offer and output under merit-order dispatch with isolated zones."""
    schedule = GridModel.from_parquet(spark, data_dir).dispatch.filter(
        "resource IS NOT NULL"
    )
    return schedule.selectExpr(*UNIT_HOUR_KEY, "zone_no", "kind", "offer_mw", "mw")


def prepared_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write series cells and fleet as co-bucketed tables, then run ``merit_order_dispatch`` on only those two."""
    prepared_dir = new_scratch_path(spark, "prepared")
    prepare_tables(spark, Tables.from_parquet(spark, data_dir), prepared_dir)
    return merit_order_dispatch(spark, prepared_dir)


def dispatch_stress_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortage and cost per weather year under stress scenarios.

    The scenarios raise demand or fuel prices, or reduce wind and solar, hydro or plant availability.
    """
    return scenarios.scenario_totals(
        scenarios.scenario_dispatch(GridModel.from_parquet(spark, data_dir).offers)
    )


def zonal_supply_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly supply surplus or shortfall and its price-setting unit."""
    return dispatch.priced_supply_margin(
        GridModel.from_parquet(spark, data_dir).dispatch
    )


def screening_unserved_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unserved energy per weather year under merit order, for both interpretations of the hydro budget."""
    return dispatch.screening_totals(GridModel.from_parquet(spark, data_dir).dispatch)


def unserved_energy_with_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's annual unserved energy when storage is reserved for shortages."""
    model = GridModel.from_parquet(spark, data_dir)
    return storage.unserved_with_storage(
        model.margins, fleet.storage_ratings(model.fleet)
    )


def unserved_energy_with_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly unserved power with inter-zone trade subject to line limits."""
    model = GridModel.from_parquet(spark, data_dir)
    return trade.unserved_with_trade(model.margins, model.usable_lines)


def unserved_energy_with_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly unserved power with trade after reserving capacity for the regulation requirement."""
    model = GridModel.from_parquet(spark, data_dir)
    return trade.unserved_with_reserve(
        model.margins,
        model.requirement,
        fleet.storage_reserve(model.fleet),
        model.usable_lines,
    )


def dispatch_cost_with_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the minimum hourly dispatch cost with trade to the cost with isolated zones."""
    model = GridModel.from_parquet(spark, data_dir)
    return trade.cost_with_trade(model.dispatch, model.usable_lines)


def coupled_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feasible hourly schedule with trade and storage: output, curtailment, charge, discharge and flow."""
    schedule = CoupledDispatch(GridModel.from_parquet(spark, data_dir)).values
    return schedule.selectExpr(*HOUR_KEY, "variable", "name AS component", "mw")


def coupled_unserved_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unserved energy per weather year with isolated zones, with trade, and with both trade and storage."""
    return CoupledDispatch(GridModel.from_parquet(spark, data_dir)).unserved_by_pass
