"""Queries that merge, route, audit, summarise and export solver schedules."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.jobs.coverage import check_coverage
from gridframe.jobs.merges import ScheduleTable
from gridframe.jobs.study import export_schedules
from gridframe.operators import audit, fleet, lookups, rainflow, reports, schedule
from gridframe.plans.solved import SolvedStudy
from gridframe.sources.deliveries import split_into_batches
from gridframe.sources.tables import read_table
from gridframe.workspace import new_scratch_path


def schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the schedule feed in batches into a persisted table of latest values and return that table."""
    feed = read_table(spark, data_dir, "schedule_feed")
    table = ScheduleTable(spark, new_scratch_path(spark, "schedule"))
    for batch in split_into_batches(feed):
        table.merge(batch)
    return table.read()


def split_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest schedule values, each labelled with its result variable."""
    return SolvedStudy.from_parquet(spark, data_dir).results


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check deliveries against the study plan for unsolved years, missing hours and unexpected values."""
    return check_coverage(
        SolvedStudy.from_parquet(spark, data_dir), new_scratch_path(spark, "coverage")
    )


def result_folder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the schedules as seven wide CSV files per case and year, and return file statistics."""
    return export_schedules(
        SolvedStudy.from_parquet(spark, data_dir), new_scratch_path(spark, "export")
    )


def curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curtailed wind and solar power per unit and hour."""
    return SolvedStudy.from_parquet(spark, data_dir).curtailment


def area_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that supply, storage, trade and demand balance in every zone and hour."""
    return SolvedStudy.from_parquet(spark, data_dir).area_balance


def zone_supply_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each zone's served demand to the zones that generated it, using flow tracing."""
    return SolvedStudy.from_parquet(spark, data_dir).supply_origins


def flow_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every flow against its line's limits."""
    return SolvedStudy.from_parquet(spark, data_dir).flow_audit


def interface_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each interface's flow with its limit, which solvers are not required to enforce."""
    return SolvedStudy.from_parquet(spark, data_dir).interface_flows


def storage_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storage unit's hourly state of charge, with flags for infeasible operation."""
    return SolvedStudy.from_parquet(spark, data_dir).storage_state


def regulation_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the headroom of regulation providers with the hourly requirement."""
    return (
        SolvedStudy.from_parquet(spark, data_dir)
        .with_stored_units()
        .regulation_headroom
    )


def output_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every generator's output against its available capacity."""
    return SolvedStudy.from_parquet(spark, data_dir).with_stored_units().output_audit


def thermal_cycling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each thermal unit's starts and its violations of ramp, minimum-power and minimum up/down time limits."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    thermal_units = fleet.attach_operating_limits(
        study.model.resources.filter("kind = 'thermal'")
    )
    return audit.audit_cycling(study.outputs, thermal_units)


def schedule_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each solved weather year based on the combined audit results."""
    return SolvedStudy.from_parquet(spark, data_dir).audit_summary()


def production_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variable cost per weather year, zone and unit kind."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    return reports.production_cost(
        schedule.yearly_energy(study.values, study.model.priced_units)
    )


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy and utilisation by prime mover and unit kind, with subtotals."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    units = fleet.attach_prime_mover(study.model.resources, study.model.mappings)
    return reports.generation_mix(schedule.yearly_energy(study.values, units))


def fuel_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel consumption and its cost at both the mean price and the actual hourly prices."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    model = study.model
    thermal_units = fleet.attach_heat_rate(
        model.resources.filter("kind = 'thermal'"), model.cases
    )
    priced_units = lookups.attach_fuel_price(thermal_units, model.fuel_prices)
    return reports.fuel_consumption(
        study.outputs, priced_units, model.calendar, model.cells
    )


def line_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's utilisation and how often its flow is at a limit."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    return reports.line_congestion(study.flows, study.model.limits)


def storage_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storage unit's annual throughput, cycle count and discharge during shortages."""
    study = SolvedStudy.from_parquet(spark, data_dir).with_stored_units()
    state = audit.storage_state(
        study.values, study.model.stores, "zone_no", "energy_mwh", "eff_out"
    )
    return reports.storage_utilisation(state, study.unserved)


def storage_cycle_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each storage unit's annual cycles by depth, to assess wear in a schedule solved without cycling limits."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    return rainflow.cycle_depths(
        audit.storage_state(study.values, study.model.stores, "energy_mwh")
    )


def shortage_risk_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each zone's shortages by month and hour of day."""
    return reports.shortage_risk_by_hour(
        SolvedStudy.from_parquet(spark, data_dir).unserved
    )


def screening_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation between the merit-order estimate and the solver's schedule."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    return reports.screening_gap(
        study.model.for_years(study.feed).dispatch, study.outputs
    )
