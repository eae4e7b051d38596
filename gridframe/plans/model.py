"""Grid model for one or more cases, exposed as lazy DataFrames over the input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridframe.keys import CASE_KEY
from gridframe.operators import (
    adequacy,
    attributes,
    dispatch,
    fleet,
    lookups,
    network,
    timeseries,
    validation,
)
from gridframe.sources.cell_buckets import FLEET_BUCKETS
from gridframe.sources.tables import Tables, table_path
from gridframe.workspace import materialize, materialize_all

WEATHER_KINDS = ("vre", "must_run", "hydro")


class GridModel:
    """Grid model whose attributes are logical plans built on first access. Only ``fleet`` is computed before an action.

    Assign to an attribute (e.g. different periods or a materialized copy) to override it in plans built afterwards.
    With ``hourly_budget``, hydro is capped at the hourly minimum of its two series instead of by one series all year.
    """

    def __init__(self, tables: Tables, hourly_budget: bool = False):
        self.tables = tables
        self.hourly_budget = hourly_budget

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "GridModel":
        """Load the model for the cases in ``data_dir``, reusing the bucketed fleet table if one was prepared."""
        tables = Tables.from_parquet(spark, data_dir)
        fleet_df = FLEET_BUCKETS.read(spark, table_path(data_dir, "fleet"))
        return cls(tables) if fleet_df is None else PreparedModel(tables, fleet_df)

    def with_stored_entities(self) -> "GridModel":
        """Return a copy with zones, lines and fleet materialized, for jobs that run multiple actions."""
        return self._assembled(
            self.tables,
            self.periods,
            *materialize_all(self.zones, self.lines, self.priced_roster),
        )

    def with_stored_units(self) -> "GridModel":
        """Return a copy with units materialized, for plans that reuse them across branches and do not need costs."""
        model = GridModel(self.tables, self.hourly_budget)
        model.periods, model.zones, model.lines = self.periods, self.zones, self.lines
        model._roster = materialize(self._roster)
        model.resources = model.units.filter("kind <> 'unserved'")
        return model

    def restricted_to(self, cases: DataFrame) -> "GridModel":
        """Filter the model to the given cases. Series cells need no filter: they are joined to filtered entities."""

        def filter_to_cases(df: DataFrame) -> DataFrame:
            return df.join(cases, CASE_KEY, "left_semi")

        tables = Tables(
            lambda table: (
                self.cells
                if table == "series_cells"
                else filter_to_cases(self.tables[table])
            )
        )
        return self._assembled(
            tables,
            *map(filter_to_cases, (self.periods, self.zones, self.lines, self.fleet)),
        )

    def for_years(self, years: DataFrame) -> "GridModel":
        """Filter the model to the given cases and weather years."""
        periods = materialize(timeseries.filter_periods(self.periods, years))
        filtered_fleet = timeseries.attach_period(
            self.fleet.drop(*timeseries.PERIOD_COLUMNS), periods
        )
        return self._assembled(
            self.tables, periods, self.zones, self.lines, filtered_fleet
        )

    @property
    def cases(self) -> DataFrame:
        """One row per case with its run settings."""
        return self.tables["study_cases"]

    @property
    def cells(self) -> DataFrame:
        """The wide hourly files unpivoted to long format."""
        return self.tables["series_cells"]

    @cached_property
    def periods(self) -> DataFrame:
        """Cases with a ``years`` array of the weather years to study."""
        return timeseries.study_periods(self.cases)

    @cached_property
    def calendar(self) -> DataFrame:
        """Row range and hours of each weather year."""
        return timeseries.explode_weather_years(self.periods)

    @cached_property
    def parameters(self) -> DataFrame:
        """Cases with ``voll`` and ``reg_fraction`` columns added."""
        cases_with_voll = lookups.attach_voll(self.cases, self.cells)
        return lookups.attach_regulation_fraction(
            cases_with_voll, self.tables["reserve_rows"]
        )

    @cached_property
    def mappings(self) -> DataFrame:
        """One code per lookup sheet and key."""
        return lookups.code_mappings(self.tables["mapping_rows"])

    @cached_property
    def fuel_prices(self) -> DataFrame:
        """Mean price per fuel."""
        return lookups.fuel_prices(self.cells)

    @cached_property
    def zones(self) -> DataFrame:
        """Grid zones of each case."""
        return network.grid_zones(self.tables["network_rows"])

    @cached_property
    def lines(self) -> DataFrame:
        """Transmission lines before expansion is applied."""
        return network.build_lines(self.tables["network_rows"])

    @cached_property
    def rated_lines(self) -> DataFrame:
        """Transmission lines with their post-expansion rating."""
        return network.expanded_lines(self.lines, self.tables["expansion_rows"])

    @cached_property
    def named_lines(self) -> DataFrame:
        """``rated_lines`` with the names of their endpoint zones."""
        return network.named_lines(self.rated_lines, self.zones)

    @cached_property
    def limits(self) -> DataFrame:
        """Flow limit of each line in both directions."""
        return network.interchange_limits(self.rated_lines)

    @cached_property
    def usable_lines(self) -> DataFrame:
        """Lines that can transfer power between known zones."""
        return network.usable_lines(self.limits, self.zones)

    @cached_property
    def interface_members(self) -> DataFrame:
        """Member lines of each flow group, with their direction sign."""
        return network.interface_members(self.tables["flow_group_rows"], self.lines)

    @cached_property
    def listed_rows(self) -> DataFrame:
        """Resource file rows included in the model, before deduplication."""
        return fleet.listed_rows(self.tables["resource_rows"])

    @cached_property
    def resources(self) -> DataFrame:
        """Physical units with their capacity and all source file columns."""
        return fleet.attach_capacity(
            fleet.deduplicate_resources(self.listed_rows), self.tables["capacity_rows"]
        )

    @cached_property
    def units(self) -> DataFrame:
        """``resources`` plus the pseudo-generators for unserved demand."""
        return self._roster.filter("kind <> 'load'")

    @cached_property
    def priced_units(self) -> DataFrame:
        """``units`` with their costs."""
        return self.priced_roster.filter("kind <> 'load'")

    @cached_property
    def fleet(self) -> DataFrame:
        """``priced_units`` and zonal loads with their study period, materialized for reuse across plan branches."""
        return materialize(self.priced_roster)

    @cached_property
    def stores(self) -> DataFrame:
        """Storage unit ratings."""
        return fleet.storage_ratings(self.resources)

    @cached_property
    def loads(self) -> DataFrame:
        """Hourly demand per zone."""
        return timeseries.zonal_loads(self.cells, self.zones, self.periods)

    @cached_property
    def demand_extract(self) -> DataFrame:
        """Demand columns included in the result folders."""
        return timeseries.demand_extract(self.cells, self.zones, self.periods)

    @cached_property
    def requirement(self) -> DataFrame:
        """Hourly regulation requirement."""
        return timeseries.regulation_requirement(
            self.cells, self.tables["reserve_rows"], self.periods
        )

    @cached_property
    def availability(self) -> DataFrame:
        """Hourly capacity factor and available MW of all weather-dependent units."""
        return self.availability_of(self.resources, *WEATHER_KINDS)

    def availability_of(self, units: DataFrame, *kinds: str) -> DataFrame:
        """Return hourly availability for ``units``, filtered to the given kinds."""
        units_with_period = timeseries.attach_period(units, self.periods)
        return timeseries.hourly_inputs(
            self.cells, units_with_period, kinds, self.hourly_budget
        ).drop("demand_mw")

    def hours_of(self, *kinds: str) -> DataFrame:
        """Return hourly demand or availability for ``fleet`` members of the given kinds as a single DataFrame."""
        return timeseries.hourly_inputs(
            self.cells, self.fleet, kinds, self.hourly_budget
        )

    def weeks_of(self, *kinds: str) -> DataFrame:
        """Return the MW values of ``hours_of`` packed into one row per fleet member and week."""
        return timeseries.weekly_inputs(
            self.cells, self.fleet, kinds, self.hourly_budget
        )

    @cached_property
    def renewable_profiles(self) -> DataFrame:
        """Full variability series of wind, solar and rooftop units, without applying the study calendar."""
        series_keys = self.resources.filter("kind IN ('vre', 'must_run')").selectExpr(
            "case_id", "resource AS series"
        )
        matched_cells = timeseries.join_owners(
            self.cells.filter("sheet = 'variability'"), series_keys.distinct()
        )
        return matched_cells.selectExpr(*self.cells.columns)

    @cached_property
    def inputs(self) -> DataFrame:
        """Union of ``loads`` and ``availability``, built in one scan of the cells unless either is already set."""
        if vars(self).keys() & {"loads", "availability"}:
            return dispatch.union_with_demand(self.loads, self.availability)
        return self.hours_of("load", *WEATHER_KINDS)

    @cached_property
    def offers(self) -> DataFrame:
        """Supply offer of each dispatchable unit for each hour of its zone."""
        return dispatch.hourly_offers(self.inputs, dispatch.supply_stack(self.fleet))

    @cached_property
    def dispatch(self) -> DataFrame:
        """Merit-order dispatch schedule."""
        return dispatch.merit_order_dispatch(self.offers)

    @cached_property
    def margins(self) -> DataFrame:
        """Hourly supply surplus or shortfall per zone."""
        return dispatch.supply_margin(self.inputs, self.fleet)

    @cached_property
    def residual_load(self) -> DataFrame:
        """Hourly demand net of wind and solar per case."""
        return adequacy.residual_load(self.hours_of("load", "vre", "must_run"))

    @cached_property
    def fleet_findings(self) -> DataFrame:
        """Validation findings for the resource and capacity files."""
        return validation.fleet_findings(
            self.listed_rows, self.resources, self.zones, self.cases
        )

    @cached_property
    def mapping_findings(self) -> DataFrame:
        """Validation findings for failed lookups and unknown codes."""
        return validation.mapping_findings(
            self.resources, self.mappings, self.fuel_prices
        )

    @cached_property
    def network_findings(self) -> DataFrame:
        """Validation findings for zones, lines, expansions and flow groups."""
        network_rows, expansions, groups = (
            self.tables[f"{name}_rows"]
            for name in ("network", "expansion", "flow_group")
        )
        return validation.network_findings(
            network_rows, self.zones, self.lines, expansions, groups, self.cases
        )

    @cached_property
    def series_findings(self) -> DataFrame:
        """Validation findings for hourly series and parameters that do not cover the study calendar."""
        return validation.series_findings(
            self.cells,
            self.zones,
            self.resources,
            self.tables["reserve_rows"],
            self.calendar,
            self.parameters,
        )

    @cached_property
    def blank_attributes(self) -> DataFrame:
        """Required attributes that are blank. Excluded from ``findings`` because they do not block a conversion."""
        network_rows, expansions, groups = (
            self.tables[f"{name}_rows"]
            for name in ("network", "expansion", "flow_group")
        )
        unit_blanks = attributes.find_missing_unit_attributes(
            fleet.deduplicate_resources(self.listed_rows), self.cases
        )
        return unit_blanks.unionByName(
            attributes.find_missing_network_attributes(
                network_rows, self.zones, expansions, groups
            )
        )

    @cached_property
    def findings(self) -> DataFrame:
        """Union of the fleet, mapping, network and series validation findings."""
        return validation.combine_findings(
            {
                "fleet": self.fleet_findings,
                "mappings": self.mapping_findings,
                "network": self.network_findings,
                "series": self.series_findings,
            }
        )

    @cached_property
    def _roster(self) -> DataFrame:
        roster = fleet.build_roster(
            self.tables["resource_rows"], self.tables["network_rows"]
        )
        # Assign load names last so that the join on name can reuse the roster's existing partitioning.
        return fleet.assign_load_names(
            fleet.attach_capacity(roster, self.tables["capacity_rows"])
        )

    @cached_property
    def priced_roster(self) -> DataFrame:
        """Unmaterialized plan for ``fleet``, for jobs that persist it to their own location."""
        cases = lookups.attach_voll(self.periods, self.cells)
        return fleet.attach_marginal_cost(
            self._roster, cases, self.fuel_prices, *timeseries.PERIOD_COLUMNS
        )

    def _assembled(
        self,
        tables: Tables,
        periods: DataFrame,
        zones: DataFrame,
        lines: DataFrame,
        stored_fleet: DataFrame,
    ) -> "GridModel":
        model = GridModel(tables, self.hourly_budget)
        model.periods, model.zones, model.lines = periods, zones, lines
        model.fleet = model.priced_roster = model._roster = stored_fleet
        model.resources = model.units.filter("kind <> 'unserved'")
        return model


class PreparedModel(GridModel):
    """Model with a precomputed fleet bucketed like the series cells, so plans avoid rebuilding it or shuffling to join.

    Assigning to an upstream attribute, such as ``fuel_prices``, invalidates the stored fleet so later plans rebuild it.
    """

    _FLEET_SOURCES = frozenset(
        {
            "tables",
            "periods",
            "fuel_prices",
            "listed_rows",
            "resources",
            "priced_roster",
        }
    )

    def __init__(
        self, tables: Tables, stored_fleet: DataFrame, hourly_budget: bool = False
    ):
        super().__init__(tables, hourly_budget)
        self._stored: DataFrame | None = stored_fleet

    def __setattr__(self, name: str, value: object) -> None:
        super().__setattr__(name, value)
        if name in self._FLEET_SOURCES:
            self._stored = None

    @cached_property
    def fleet(self) -> DataFrame:
        return super().fleet if self._stored is None else self._stored

    @cached_property
    def priced_roster(self) -> DataFrame:
        return super().priced_roster if self._stored is None else self._stored

    @cached_property
    def resources(self) -> DataFrame:
        return self._in_place_of(super().resources).filter(
            "kind NOT IN ('load', 'unserved')"
        )

    @cached_property
    def _roster(self) -> DataFrame:
        return self._in_place_of(super()._roster)

    def availability_of(self, units: DataFrame, *kinds: str) -> DataFrame:
        resolved_units = (
            self._in_place_of(units, *timeseries.PERIOD_COLUMNS)
            if units is self.resources
            else units
        )
        return super().availability_of(resolved_units, *kinds)

    def _in_place_of(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return (
            df
            if self._stored is None
            else self._stored.selectExpr(*df.columns, *extra_columns)
        )
