"""A solved schedule paired with its grid model, with all audit checks exposed as lazy DataFrames."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridframe.keys import LINE_KEY
from gridframe.operators import audit, reports, schedule, tracing
from gridframe.operators.bundles import regrouped
from gridframe.plans.model import GridModel
from gridframe.workspace import materialize_all


class SolvedStudy:
    """A grid model and its solver ``feed``. Duplicates and corrections are resolved to the latest ``attempt``."""

    def __init__(self, model: GridModel, feed: DataFrame):
        self.model = model
        self.feed = feed

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "SolvedStudy":
        """Load the cases and the solver feed from ``data_dir``."""
        model = GridModel.from_parquet(spark, data_dir)
        return cls(model, model.tables["schedule_feed"])

    def with_stored_units(self) -> "SolvedStudy":
        """Return a copy with the model's units materialized, for checks that reuse them across plan branches."""
        return SolvedStudy(self.model.with_stored_units(), self.feed)

    @cached_property
    def current(self) -> DataFrame:
        """The feed deduplicated to the latest attempt per key, including null values."""
        return schedule.latest_attempts(schedule.repartition_by_route(self.feed))

    @cached_property
    def values(self) -> DataFrame:
        """Rows of ``current`` with a non-null ``mw``."""
        return self.current.filter("mw IS NOT NULL")

    @cached_property
    def outputs(self) -> DataFrame:
        """Generator output by ``resource``."""
        return schedule.get_latest_values(self.feed, "output", "resource")

    @cached_property
    def flows(self) -> DataFrame:
        """Flows by ``line_name``."""
        return schedule.get_latest_values(self.feed, "flow", "line_name")

    @cached_property
    def routes(self) -> DataFrame:
        """Lookup table of the components and quantities defined by the model."""
        return schedule.routes(self.model.units, self.model.lines)

    @cached_property
    def results(self) -> DataFrame:
        """``values`` mapped to their result variable."""
        return schedule.split_results(self.values, self.routes)

    @cached_property
    def unserved(self) -> DataFrame:
        """Unserved demand per zone and hour."""
        return reports.unserved_power(self.outputs, self.model.units)

    @cached_property
    def curtailment(self) -> DataFrame:
        """Curtailed wind and solar power."""
        return schedule.curtailment(
            self.outputs, self.model.availability_of(self.model.resources, "vre")
        )

    @cached_property
    def area_balance(self) -> DataFrame:
        """Hourly power balance per zone."""
        return audit.area_balance(
            self.values, self._stored_routes, self.model.hours_of("load", "must_run")
        )

    @cached_property
    def supply_origins(self) -> DataFrame:
        """Annual served load per zone, broken down by supplying zone."""
        return tracing.supply_origins(
            self.values, self._stored_routes, self.model.hours_of("load", "must_run")
        )

    @cached_property
    def flow_audit(self) -> DataFrame:
        """Flows checked against line limits."""
        return audit.audit_flow_limits(self.flows, self.model.limits)

    @cached_property
    def interface_flows(self) -> DataFrame:
        """Flows checked against interface limits."""
        return audit.interface_flows(self.flows, self.model.interface_members)

    @cached_property
    def output_audit(self) -> DataFrame:
        """Generator output checked against availability."""
        availability = self.model.availability_of(self.model.resources, "vre", "hydro")
        return audit.output_limit_audit(self.outputs, self.model.units, availability)

    @cached_property
    def storage_state(self) -> DataFrame:
        """Storage state of charge, with flags for infeasible operation."""
        return audit.storage_state(self.values, self.model.stores)

    @cached_property
    def regulation_headroom(self) -> DataFrame:
        """Regulation headroom checked against the requirement."""
        reserve_units = self.model.resources.filter(
            "reg_max > 0 AND kind <> 'must_run'"
        )
        availability = self.model.availability_of(reserve_units, "vre", "hydro")
        return audit.regulation_headroom(
            self.values,
            self.routes,
            reserve_units,
            availability,
            self.model.requirement,
        )

    def audit_summary(self) -> DataFrame:
        """Run all checks and count their findings per weather year.

        The fleet, lines and current values are each used by several checks, so they are materialized up front.
        """
        model = GridModel(self.model.tables, self.model.hourly_budget)
        study = SolvedStudy(model, self.feed)
        model.zones, model.units, model.lines, study.current = materialize_all(
            self.model.zones,
            self.model.units,
            self.model.lines,
            self.current.drop("attempt", "written_at"),
        )
        model.periods, model.resources = self.model.periods, model.units.filter(
            "kind <> 'unserved'"
        )
        study.outputs = schedule.filter_quantity(study.values, "output", "resource")
        study.flows = regrouped(
            schedule.filter_quantity(study.values, "flow", "line_name"),
            LINE_KEY,
            "ts",
            "mw",
        )
        study.storage_state = audit.storage_state(study.values, model.stores)
        study.values = schedule.repartition_by_route(study.values)
        violations = {
            "missing_values": study.current.filter("mw IS NULL"),
            "unmatched_values": study.results.filter("variable = 'unmatched'"),
            "balance_faults": study.area_balance.filter("residual_mw <> 0"),
            "flow_faults": study.flow_audit.filter("excess_mw > 0"),
            "output_faults": study.output_audit.filter("excess_mw > 0"),
            "storage_faults": study.storage_state.filter(
                "out_of_range OR over_power OR simultaneous"
            ),
            "reserve_faults": study.regulation_headroom.filter("shortfall_mw > 0"),
        }
        warnings = {"interface_notes": study.interface_flows.filter("excess_mw > 0")}
        return audit.audit_summary(study.current, violations, warnings)

    @cached_property
    def _stored_routes(self) -> DataFrame:
        return schedule.routes(self.model.fleet, self.model.lines)
