"""Merit-order dispatch for multiple what-if scenarios that vary demand, fuel prices, weather or plant capacity.

All scenarios share the offers already grouped by zone and week, so together they scan and shuffle no more data than a
single dispatch. Offers are sorted once per distinct fuel price, and only then exploded into one row per scenario.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame

from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    exprs,
    sql_literal,
    over,
)
from gridframe.functions.numeric import exceeds, positive_part, snap_to_zero, total
from gridframe.keys import CASE_YEAR_KEY
from gridframe.operators.dispatch import AUCTION_KEY, accepted_offer_sql

_SCENARIO_AUCTION_KEY = [*AUCTION_KEY, "scenario"]


@dataclass(frozen=True)
class Scenario:
    """Scaling factors for demand, all fuel prices, and available renewable (wind and solar), hydro and thermal output."""

    demand: float = 1
    fuel_price: float = 1
    renewables: float = 1
    hydro: float = 1
    thermal: float = 1

    def __post_init__(self):
        if not all(0 <= factor < math.inf for factor in astuple(self)):
            raise ValueError(f"Factors must be finite and not negative: {self}")


STRESS_TESTS = {
    "as_planned": Scenario(),
    "demand_growth": Scenario(demand=1.15),
    "dear_fuel": Scenario(fuel_price=2),
    "dark_and_calm": Scenario(renewables=0.5),
    "dry_year": Scenario(hydro=0.6),
    "early_retirement": Scenario(thermal=0.8),
}


def scenario_dispatch(
    offers: DataFrame, scenarios: Mapping[str, Scenario] = STRESS_TESTS
) -> DataFrame:
    """Compute each unit's hourly ``offer_mw``, ``marginal_cost`` and ``mw`` per ``scenario`` from ``hourly_offers``.

    Rooftop output is scaled as renewables. Fuel prices affect only thermal units, so they can change the merit order.
    """
    if not scenarios:
        raise ValueError("Give at least one scenario.")
    cost_aliases = {
        _scenario_cost_sql(scenario): f"cost_{i}"
        for i, scenario in enumerate(scenarios.values())
    }
    preceding_offer_exprs = (
        f"{_preceding_offers_sql(scenario, cost_aliases[_scenario_cost_sql(scenario)])} AS ahead_{i}"
        for i, scenario in enumerate(scenarios.values())
    )
    struct_exprs = (
        _scenario_struct_sql(*item, f"ahead_{i}")
        for i, item in enumerate(scenarios.items())
    )
    return (
        offers.selectExpr(
            "*", *(f"{cost_sql} AS {alias}" for cost_sql, alias in cost_aliases.items())
        )
        .selectExpr("*", *preceding_offer_exprs)
        .selectExpr("*", f"inline(array({', '.join(struct_exprs)}))")
        .selectExpr(
            *_SCENARIO_AUCTION_KEY,
            "resource",
            "kind",
            f"{positive_part(snap_to_zero('demand_mw * demand_factor - must_run_mw * renewables_factor'))} AS net_mw",
            "demand_mw * demand_factor AS demand_mw",
            "scaled_offer_mw AS offer_mw",
            "scaled_cost AS marginal_cost",
            "ahead_mw",
        )
        .selectExpr(
            "* EXCEPT (ahead_mw)", f"{accepted_offer_sql('offer_mw', 'ahead_mw')} AS mw"
        )
    )


def scenario_totals(schedule: DataFrame) -> DataFrame:
    """Aggregate energy totals, cost of served energy, shortage hours and peak shortage per year and scenario."""
    metrics = {
        "demand_mwh": "max(demand_mw)",
        "nse_mwh": total("mw", "kind = 'unserved'"),
        "thermal_mwh": total("mw", "kind = 'thermal'"),
        "curtailed_mwh": total("offer_mw - mw", "kind = 'vre'"),
        "variable_cost": total("mw * marginal_cost", "kind <> 'unserved'"),
    }
    sum_exprs = [f"sum({name}) AS {name}" for name in metrics]
    return (
        schedule.groupBy(*_SCENARIO_AUCTION_KEY)
        .agg(*exprs(*(f"{agg_sql} AS {name}" for name, agg_sql in metrics.items())))
        # Only shortages need hourly totals across zones, so all other rows are aggregated into a single group.
        .groupBy(
            *CASE_YEAR_KEY, "scenario", *exprs("if(nse_mwh > 0, ts, NULL) AS short_ts")
        )
        .agg(*exprs(*sum_exprs))
        .groupBy(*CASE_YEAR_KEY, "scenario")
        .agg(
            *exprs(
                *sum_exprs,
                f"count_if({exceeds('nse_mwh')}) AS short_hours",
                "max(nse_mwh) AS peak_nse_mw",
            )
        )
    )


def _double_literal(value: float) -> str:
    return f"double('{float(value)}')"


def _offer(scenario: Scenario) -> str:
    factors = {
        "thermal": scenario.thermal,
        "hydro": scenario.hydro,
        "vre": scenario.renewables,
    }
    when_clauses = " ".join(
        f"WHEN {sql_literal(kind)} THEN {_double_literal(factor)}"
        for kind, factor in factors.items()
    )
    return f"offer_mw * CASE kind {when_clauses} ELSE 1D END"


def _scenario_cost_sql(scenario: Scenario) -> str:
    return f"marginal_cost * if(kind = 'thermal', {_double_literal(scenario.fuel_price)}, 1D)"


def _preceding_offers_sql(scenario: Scenario, cost_col: str) -> str:
    return f"sum({_offer(scenario)}) {over(AUCTION_KEY, f'{cost_col} NULLS LAST, resource', FRAME_BEFORE_CURRENT_ROW)}"


def _scenario_struct_sql(name: str, scenario: Scenario, preceding_col: str) -> str:
    factors_sql = ", ".join(
        f"{_double_literal(factor)} AS {field}_factor"
        for field, factor in asdict(scenario).items()
    )
    offer_sql = f"{_offer(scenario)} AS scaled_offer_mw, {_scenario_cost_sql(scenario)} AS scaled_cost, {preceding_col} AS ahead_mw"
    return f"struct({sql_literal(name)} AS scenario, {factors_sql}, {offer_sql})"
