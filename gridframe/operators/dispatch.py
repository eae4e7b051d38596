"""Screening dispatch: each zone serves its net load from its own units in merit order (cheapest first).

This is the least-cost schedule only without storage, trade and binding reserves, so it is an estimate and not a bound.
Hours are independent: the largest group that any step collects is the units of one zone in one hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.expressions import FRAME_BEFORE_CURRENT_ROW, exprs, over
from gridframe.functions.numeric import positive_part, snap_to_zero, total
from gridframe.keys import (
    CASE_YEAR_KEY,
    HOUR_KEY,
    ZONE_KEY,
    ZONE_HOUR_KEY,
    ZONE_WEEK_KEY,
)
from gridframe.operators.bundles import by_week, regrouped
from gridframe.operators.joins import hint_merge_join, union_by_name
from gridframe.operators.timeseries import calendar_weeks, explode_weather_years

_IS_SUPPLY = "kind IN ('thermal', 'hydro', 'vre')"
_IS_STACKED = f"{_IS_SUPPLY} OR kind = 'unserved'"
_STACK_UNIT_COLUMNS = [
    "zone_no",
    "resource",
    "unit_no",
    "kind",
    "capacity_mw",
    "marginal_cost",
]
_FULL_OFFER = positive_part("capacity_mw")
_AMOUNT_COLUMNS = ["demand_mw", "available_mw"]

# Offers are partitioned by zone and week. Including the week in this hourly key lets Spark skip the shuffle.
AUCTION_KEY = [*ZONE_WEEK_KEY, "ts"]


def union_with_demand(loads: DataFrame, unit_hours: DataFrame) -> DataFrame:
    """Union hourly demand with ``unit_hours``, in the ``inputs`` format that this module's operators expect."""
    return union_by_name(loads.selectExpr(*ZONE_HOUR_KEY, "demand_mw"), unit_hours)


def net_load(inputs: DataFrame) -> DataFrame:
    """Compute each zone's hourly demand minus its fixed rooftop output, split into ``net_mw`` and ``surplus_mw``."""
    return _aggregate_zone_hours(inputs)


def supply_stack(fleet: DataFrame, shed_last: bool = False) -> DataFrame:
    """Rank each zone's dispatchable units by cost, then name. With ``shed_last``, unserved demand ranks last.

    The stack is replicated for each week of the units' study period, so that a large zone's hours are spread across
    tasks. Ranking uses the same partitioning as the later join with those hours.
    """
    unit_weeks = calendar_weeks(
        explode_weather_years(fleet.filter(_IS_STACKED), *_STACK_UNIT_COLUMNS),
        *_STACK_UNIT_COLUMNS,
    )
    return unit_weeks.selectExpr("*", _merit_rank_sql(ZONE_WEEK_KEY, shed_last))


def collect_supply_stack(fleet: DataFrame, shed_last: bool = False) -> DataFrame:
    """Collect the supply stack into one ``units`` array per zone and weather year, in merit order with ``full_mw``.

    ``installed_mw`` is the total capacity of those units, excluding the unserved-demand pseudo-generator.
    """
    unit_struct = f"struct(merit_rank, resource, unit_no, kind, marginal_cost, {_FULL_OFFER} AS full_mw)"
    return (
        fleet.filter(_IS_STACKED)
        .selectExpr("*", _merit_rank_sql(ZONE_KEY, shed_last))
        .groupBy(*ZONE_KEY, "years")
        .agg(
            *exprs(
                f"sort_array(collect_list({unit_struct})) AS units",
                f"{total(_FULL_OFFER, _IS_SUPPLY)} AS installed_mw",
            )
        )
        .selectExpr(
            *ZONE_KEY, "explode(years) AS weather_year", "units", "installed_mw"
        )
    )


def hourly_offers(inputs: DataFrame, stack: DataFrame) -> DataFrame:
    """Return one row per zone-hour and stack unit, with ``offer_mw``: available output, defaulting to full capacity.

    ``cautious_offer_mw`` applies hydro budgets hour by hour instead. A zone without units keeps one row with a null
    ``resource``. A single shuffle by zone and week covers collecting each hour's weather-dependent offers into a map,
    joining the stack and dispatching, so the far more numerous unit-hour rows are never shuffled. The stack grows with
    units and weeks, so it uses a sort-merge join, which can spill to disk, rather than a hash join.
    """

    def offer_map_sql(offer: str, condition: str) -> str:
        return f"map_from_entries(collect_list(struct(unit_no, {positive_part(offer)})) FILTER (WHERE {condition}))"

    projected = inputs.selectExpr(
        *ZONE_HOUR_KEY,
        "unit_no",
        "kind",
        *_AMOUNT_COLUMNS,
        "cf_hourly_min * capacity_mw AS cautious_mw",
    )
    zone_hours = _aggregate_zone_hours(
        by_week(projected, *_AMOUNT_COLUMNS, "cautious_mw", keys=ZONE_WEEK_KEY),
        offer_map_sql("available_mw", _IS_SUPPLY) + " AS offers",
        offer_map_sql("cautious_mw", "kind = 'hydro'") + " AS cautious_offers",
        keys=AUCTION_KEY,
    )
    return zone_hours.join(stack.hint("merge"), ZONE_WEEK_KEY, "left").selectExpr(
        "* EXCEPT (offers, cautious_offers)",
        f"coalesce(try_element_at(offers, unit_no), {_FULL_OFFER}) AS offer_mw",
        "coalesce(try_element_at(cautious_offers, unit_no), offer_mw) AS cautious_offer_mw",
    )


def accepted_offer_sql(offer: str, preceding_total: str) -> str:
    """Build SQL for the accepted part of ``offer``: the net load left after ``preceding_total``, up to the offer."""
    return snap_to_zero(
        f"least({offer}, {positive_part(f'net_mw - coalesce({preceding_total}, 0)')})"
    )


def merit_order_dispatch(offers: DataFrame) -> DataFrame:
    """Add ``mw`` and ``cautious_mw``: the net load left after earlier units, capped at the unit's respective offer."""
    preceding_window = over(AUCTION_KEY, "merit_rank", FRAME_BEFORE_CURRENT_ROW)
    return offers.selectExpr(
        "*",
        f"sum(offer_mw) {preceding_window} AS ahead_mw",
        f"sum(cautious_offer_mw) {preceding_window} AS cautious_ahead_mw",
    ).selectExpr(
        "* EXCEPT (ahead_mw, cautious_ahead_mw)",
        f"{accepted_offer_sql('offer_mw', 'ahead_mw')} AS mw",
        f"{accepted_offer_sql('cautious_offer_mw', 'cautious_ahead_mw')} AS cautious_mw",
    )


def supply_margin(inputs: DataFrame, resources: DataFrame) -> DataFrame:
    """Compute each zone's hourly supply surplus or shortfall, and ``eligible_mw``, the supply eligible for regulation.

    Supply is the zone's installed capacity minus weather-related derates, so this needs neither costs nor a row per
    thermal unit and hour.
    """
    unit_filters = {"all": _IS_SUPPLY, "members": f"{_IS_SUPPLY} AND reg_max > 0"}
    derate = f"{_FULL_OFFER} - {positive_part('available_mw')}"
    derate_aggs = (
        f"{total(derate, condition)} AS {name}_withheld"
        for name, condition in unit_filters.items()
    )
    installed_aggs = (
        f"{total(_FULL_OFFER, condition)} AS {name}_installed"
        for name, condition in unit_filters.items()
    )
    projected = inputs.selectExpr(
        *ZONE_HOUR_KEY, "kind", "capacity_mw", "reg_max", *_AMOUNT_COLUMNS
    )
    balance_cols = [
        "demand_mw",
        "must_run_mw",
        *(f"{name}_withheld" for name in unit_filters),
    ]
    zone_hours = (
        _aggregate_zone_hours(
            by_week(projected, *_AMOUNT_COLUMNS, keys=ZONE_WEEK_KEY),
            *derate_aggs,
            keys=AUCTION_KEY,
        )
        .selectExpr(*ZONE_HOUR_KEY, *balance_cols)
        .transform(regrouped, ZONE_KEY, "ts", *balance_cols)
        .join(
            hint_merge_join(resources.groupBy(*ZONE_KEY).agg(*exprs(*installed_aggs))),
            ZONE_KEY,
            "left",
        )
        .selectExpr(
            "*",
            "must_run_mw + (coalesce(all_installed, 0) - all_withheld) AS supply_mw",
            f"{positive_part('members_installed - members_withheld')} AS eligible_mw",
        )
    )
    return _with_margin(zone_hours, "eligible_mw")


def priced_supply_margin(dispatch: DataFrame) -> DataFrame:
    """Compute each zone's hourly supply margin with its marginal unit: the last one dispatched, which sets the price."""
    dispatched_rank = "if(mw > 0, merit_rank, NULL)"
    zone_hours = dispatch.groupBy(*AUCTION_KEY).agg(
        *exprs(
            "max(demand_mw) AS demand_mw",
            f"max(must_run_mw) + {total('offer_mw', _IS_SUPPLY)} AS supply_mw",
            f"max_by(resource, {dispatched_rank}) AS marginal_unit",
            f"max_by(marginal_cost, {dispatched_rank}) AS price",
        )
    )
    return _with_margin(zone_hours, "marginal_unit", "price")


def offers_with_margin(offers: DataFrame) -> DataFrame:
    """Return each unit's hourly offer with the supply margin of its zone."""
    supply_expr = f"must_run_mw + sum(if({_IS_SUPPLY}, offer_mw, 0)) {over(AUCTION_KEY)} AS supply_mw"
    return _with_margin(
        offers.selectExpr("*", supply_expr),
        "week",
        "resource",
        "kind",
        "capacity_mw",
        "offer_mw",
    )


def screening_totals(dispatch: DataFrame) -> DataFrame:
    """Sum demand, unserved energy (under both interpretations of the hydro budget) and curtailment per weather year."""
    measures = {
        "demand_mwh": "max(demand_mw)",
        "nse_mwh": total("mw", "kind = 'unserved'"),
        "nse_hourly_min_mwh": total("cautious_mw", "kind = 'unserved'"),
        "curtailed_mwh": total("offer_mw - mw", "kind = 'vre'"),
    }
    return (
        dispatch.groupBy(*AUCTION_KEY)
        .agg(*exprs(*(f"{measure} AS {name}" for name, measure in measures.items())))
        .groupBy(*HOUR_KEY)
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in measures)))
        .groupBy(*CASE_YEAR_KEY)
        .agg(
            *exprs(
                "count(*) AS hour_count",
                *(f"{snap_to_zero(f'sum({name})')} AS {name}" for name in measures),
            )
        )
    )


def shortfall_by_pass(
    margins: DataFrame, exports: DataFrame, storage_flows: DataFrame
) -> DataFrame:
    """Compute non-served energy per weather year: for isolated zones, after trade, and after trade and storage."""

    def shortfall_sql(margin: str) -> str:
        return snap_to_zero(f"sum({positive_part(f'-({margin})')})")

    return (
        union_by_name(
            margins.selectExpr(*ZONE_HOUR_KEY, "margin_mw"),
            exports.selectExpr(*ZONE_HOUR_KEY, "mw AS sent_mw"),
            storage_flows.selectExpr(*ZONE_HOUR_KEY, "mw AS stored_mw"),
        )
        .transform(by_week, "margin_mw", "sent_mw", "stored_mw", keys=ZONE_WEEK_KEY)
        .groupBy(*AUCTION_KEY)
        .agg(
            *exprs(
                *(
                    f"{total(name)} AS {name}"
                    for name in ("margin_mw", "sent_mw", "stored_mw")
                )
            )
        )
        .groupBy(*CASE_YEAR_KEY)
        .agg(
            *exprs(
                f"{shortfall_sql('margin_mw')} AS isolated_nse_mwh",
                f"{shortfall_sql('margin_mw - sent_mw')} AS traded_nse_mwh",
                f"{shortfall_sql('margin_mw - sent_mw - stored_mw')} AS coupled_nse_mwh",
            )
        )
    )


def _merit_rank_sql(partition_cols: Sequence[str], shed_last: bool) -> str:
    order_by = f"{shed_last} AND kind = 'unserved', marginal_cost NULLS LAST, resource"
    return f"row_number() {over(partition_cols, order_by)} AS merit_rank"


def _aggregate_zone_hours(
    inputs: DataFrame, *aggregates: str, keys: Sequence[str] = ZONE_HOUR_KEY
) -> DataFrame:
    """Compute net load and any extra ``aggregates`` from demand and availability rows in one join-free aggregation."""
    must_run_total = total("available_mw", "kind = 'must_run'")
    net_demand = snap_to_zero("demand_mw - must_run_mw")
    return (
        inputs.groupBy(*keys)
        .agg(
            *exprs(
                "max(demand_mw) AS demand_mw",
                f"{must_run_total} AS must_run_mw",
                *aggregates,
            )
        )
        .filter("demand_mw IS NOT NULL")
        .selectExpr(
            "*",
            f"{positive_part(net_demand)} AS net_mw",
            f"net_mw - {net_demand} AS surplus_mw",
        )
    )


def _with_margin(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        *ZONE_HOUR_KEY,
        "demand_mw",
        "supply_mw",
        f"{snap_to_zero('supply_mw - demand_mw')} AS margin_mw",
        "if(margin_mw < 0, -margin_mw, 0D) AS shortfall_mw",
        *extra_cols,
    )
