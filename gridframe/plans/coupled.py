"""Dispatch with inter-zonal trade and storage, which populates all seven result files."""

from functools import cached_property

from pyspark.sql import DataFrame

from gridframe.keys import LINE_HOUR_KEY, ZONE_HOUR_KEY
from gridframe.operators import (
    dispatch,
    exports,
    fleet,
    storage,
    trade,
    weekly_dispatch,
)
from gridframe.operators.bundles import unbundled
from gridframe.plans.model import WEATHER_KINDS, GridModel
from gridframe.workspace import materialize


class CoupledDispatch:
    """A three-pass dispatch in which each pass feeds the next as an adjustment to zonal demand.

    1. Hourly flows are chosen to serve as much load as possible at the least cost, prioritizing zones without storage.
    2. Each zone's storage units then charge from its remaining surplus and discharge to cover its remaining shortfall.
    3. Each zone meets the resulting demand in merit order, shedding load last.

    The schedule respects all line, storage and availability limits, and balances supply and demand except for rooftop
    surplus that cannot be absorbed. It performs no price arbitrage and holds no reserves, so its unserved energy is an
    upper bound on the minimum achievable without reserves.

    From the input cells through the last pass, each series is stored as one row per week. Only the results are
    exploded into hourly rows.
    """

    def __init__(self, model: GridModel):
        self._model = model
        self._stores = fleet.storage_ratings(model.fleet)
        supply_stack = dispatch.collect_supply_stack(model.fleet, shed_last=True)
        self._offers = materialize(
            weekly_dispatch.weekly_offers(
                model.weeks_of("load", *WEATHER_KINDS), supply_stack
            )
        )

    @cached_property
    def flows(self) -> DataFrame:
        """The non-zero hourly line flows."""
        return unbundled(self._flow_runs, "ts", "mw").selectExpr(
            *LINE_HOUR_KEY, "from_zone", "to_zone", "mw"
        )

    @cached_property
    def storage_moves(self) -> DataFrame:
        """The non-zero hourly charging (positive) and discharging (negative) of each storage unit."""
        return unbundled(self._storage_runs, "ts", "mw").selectExpr(
            *ZONE_HOUR_KEY, "resource", "mw"
        )

    @cached_property
    def values(self) -> DataFrame:
        """The hourly values of all result variables except demand, including idle storage units and lines."""
        offers = weekly_dispatch.with_extra_demand(
            self._traded_offers, self._storage_runs
        )
        schedule = unbundled(
            weekly_dispatch.merit_order_dispatch(offers), "ts", "offer_mw", "mw"
        )
        flow_and_storage_values = exports.moved_values(
            self._offers,
            self._stores,
            self._model.lines,
            self._flow_runs,
            self._storage_runs,
        )
        return exports.dispatch_values(schedule).unionByName(flow_and_storage_values)

    @cached_property
    def unserved_by_pass(self) -> DataFrame:
        """Each weather year's unserved energy with isolated zones, after trade, and after both trade and storage."""
        weekly_dfs = (
            weekly_dispatch.supply_margin(self._offers),
            trade.net_exports(self._flow_runs),
        )
        margins, net_exports = (unbundled(df, "ts", "mw") for df in weekly_dfs)
        return dispatch.shortfall_by_pass(
            margins.withColumnRenamed("mw", "margin_mw"),
            net_exports,
            self.storage_moves,
        )

    @cached_property
    def _flow_runs(self) -> DataFrame:
        storage_units = storage.filter_operable_storage(self._stores)
        return materialize(
            trade.least_cost_flows(
                self._offers, self._model.usable_lines, storage_units
            )
        )

    @cached_property
    def _traded_offers(self) -> DataFrame:
        return weekly_dispatch.with_extra_demand(
            self._offers, trade.net_exports(self._flow_runs)
        )

    @cached_property
    def _storage_runs(self) -> DataFrame:
        return materialize(
            storage.storage_schedule(
                weekly_dispatch.supply_margin(self._traded_offers), self._stores
            )
        )
