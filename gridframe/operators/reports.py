"""Yearly summaries of a schedule: cost, generation mix, fuel, congestion, storage use and shortage patterns."""

from pyspark.sql import DataFrame

from gridframe.functions.calendar import whole_hours_between
from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    exprs,
    sql_literal,
    over,
)
from gridframe.functions.numeric import (
    TOLERANCE,
    exceeds,
    safe_divide,
    snap_to_zero,
    total,
)
from gridframe.keys import (
    CASE_KEY,
    CASE_YEAR_KEY,
    HOUR_KEY,
    LINE_KEY,
    LINE_YEAR_KEY,
    UNIT_KEY,
    UNIT_HOUR_KEY,
    UNIT_YEAR_KEY,
    ZONE_KEY,
    ZONE_HOUR_KEY,
    ZONE_YEAR_KEY,
)
from gridframe.operators.joins import hint_merge_join
from gridframe.operators.sequences import group_consecutive_hours
from gridframe.sources.layout import UNSERVED_MARKER

IS_UNSERVED_OUTPUT = (
    f"quantity = 'output' AND contains(component, {sql_literal(UNSERVED_MARKER)})"
)


def production_cost(energy: DataFrame) -> DataFrame:
    """Compute variable cost per year, zone and unit kind from ``yearly_energy``, excluding start and no-load costs."""
    return (
        energy.selectExpr(
            "*", "if(quantity = 'charge', charge_cost, marginal_cost) AS rate"
        )
        .groupBy(*ZONE_YEAR_KEY, "kind")
        .agg(
            *exprs(
                snap_to_zero(total("mwh", "quantity <> 'charge'")) + " AS output_mwh",
                snap_to_zero(total("mwh", "quantity = 'charge'")) + " AS charge_mwh",
                snap_to_zero(total("mwh * rate")) + " AS total_cost",
                "sum(if(rate IS NULL, hours, 0)) AS unpriced_rows",
            )
        )
    )


def generation_mix(energy: DataFrame) -> DataFrame:
    """Roll up energy and capacity factor by prime mover, by kind and in total, from ``yearly_energy``."""
    grouping_sets = [
        [*CASE_YEAR_KEY, "kind", "prime_mover"],
        [*CASE_YEAR_KEY, "kind"],
        CASE_YEAR_KEY,
    ]
    grain_sql = "CASE WHEN grouping(kind) = 1 THEN 'total' WHEN grouping(prime_mover) = 1 THEN 'kind' ELSE 'mover' END"
    return (
        energy.filter("quantity <> 'charge' AND kind <> 'unserved'")
        .selectExpr(*grouping_sets[0], "mwh", "hours * capacity_mw AS possible_mwh")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *exprs(
                f"{grain_sql} AS grain",
                "count(*) AS unit_count",
                f"{snap_to_zero('sum(mwh)')} AS energy_mwh",
                "sum(possible_mwh) AS possible_mwh",
            )
        )
        .selectExpr(
            "*",
            f"max(if(grain = 'total', energy_mwh, NULL)) {over(CASE_YEAR_KEY)} AS total_mwh",
        )
        .selectExpr(
            *CASE_YEAR_KEY,
            "grain",
            "kind",
            "prime_mover",
            "unit_count",
            "energy_mwh",
            f"{safe_divide('energy_mwh', 'total_mwh')} AS energy_share",
            f"{safe_divide('energy_mwh', 'possible_mwh')} AS capacity_factor",
        )
    )


def fuel_consumption(
    outputs: DataFrame, thermal: DataFrame, calendar: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute yearly fuel consumption and its cost at both the model's mean price and hourly prices.

    Consumption is aggregated per fuel and hour before the join to the price cells. The join key is offset by one row
    because the first row of the fuel file contains no prices.
    """
    prices = cells.filter("sheet = 'fuels'").selectExpr(
        "case_id", "series AS fuel", "row_idx", "cell_value AS price"
    )
    return (
        outputs.filter(exceeds("mw"))
        .join(
            hint_merge_join(
                thermal.filter(
                    "fuel IS NOT NULL AND heat_rate IS NOT NULL AND no_load_fuel IS NOT NULL"
                )
            ),
            UNIT_KEY,
        )
        .groupBy(*HOUR_KEY, "fuel")
        .agg(
            *exprs(
                "count(*) AS running",
                "sum(mw) AS mw",
                "sum(heat_rate * mw + no_load_fuel) AS burn",
                "max(fuel_price) AS mean_price",
            )
        )
        .join(calendar, CASE_YEAR_KEY, "left")
        .selectExpr(
            "*", f"start_row + {whole_hours_between('first_ts', 'ts')} + 1 AS row_idx"
        )
        .join(prices.hint("merge"), ["case_id", "fuel", "row_idx"], "left")
        .groupBy(*CASE_YEAR_KEY, "fuel")
        .agg(
            *exprs(
                "sum(running) AS running_hours",
                "sum(mw) AS energy_mwh",
                "sum(burn) AS burn_mmbtu",
                "sum(burn) * max(mean_price) AS mean_price_cost",
                "if(count(price) = count(*), sum(burn * price), NULL) AS hourly_price_cost",
            )
        )
    )


def line_congestion(flows: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute each line's yearly energy per direction, congested hours and flow reversals."""
    is_congested = f"heading IS NOT NULL AND abs(mw) >= if(heading > 0, forward_mw, reverse_mw) - {TOLERANCE}"
    return (
        flows.join(hint_merge_join(limits), LINE_KEY)
        .selectExpr("*", f"if({exceeds('abs(mw)')}, signum(mw), NULL) AS heading")
        .selectExpr(
            "*",
            f"last(heading, true) {over(LINE_YEAR_KEY, 'ts', FRAME_BEFORE_CURRENT_ROW)} AS heading_before",
        )
        .groupBy(*LINE_YEAR_KEY)
        .agg(
            *exprs(
                "count(*) AS hour_count",
                total("mw", "heading > 0") + " AS forward_mwh",
                total("-mw", "heading < 0") + " AS reverse_mwh",
                f"count_if({is_congested}) AS congested_hours",
                "count_if(heading <> heading_before) AS reversals",
            )
        )
        .selectExpr(
            "*",
            f"rank() {over(CASE_YEAR_KEY, 'congested_hours DESC')} AS congestion_rank",
        )
    )


def unserved_power(outputs: DataFrame, units: DataFrame) -> DataFrame:
    """Return a schedule's unserved demand as ``unserved_mw`` per zone and hour."""
    return (
        outputs.filter(f"startswith(resource, {sql_literal(UNSERVED_MARKER)})")
        .join(units.filter("kind = 'unserved'"), UNIT_KEY)
        .selectExpr(*ZONE_HOUR_KEY, "mw AS unserved_mw")
    )


def storage_utilisation(state: DataFrame, unserved: DataFrame) -> DataFrame:
    """Summarize each storage unit's yearly throughput and its operation during shortages in its zone.

    ``state`` is ``storage_state`` with the unit's ``zone_no``, ``energy_mwh`` and ``eff_out``.
    """
    shortage_hours = unserved.filter(exceeds("unserved_mw")).selectExpr(
        *ZONE_HOUR_KEY, "true AS short"
    )
    discharged_sql = snap_to_zero("sum(discharge_mw)")
    return (
        state.join(shortage_hours, ZONE_HOUR_KEY, "left")
        .groupBy(*UNIT_YEAR_KEY)
        .agg(
            *exprs(
                f"{snap_to_zero('sum(charge_mw)')} AS charged_mwh",
                f"{discharged_sql} AS discharged_mwh",
                f"{safe_divide(safe_divide(discharged_sql, 'max(eff_out)'), 'max(energy_mwh)')} AS full_cycles",
                "max(soc_mwh) AS peak_soc_mwh",
                "count(short) AS short_hours",
                f"{snap_to_zero(total('discharge_mw', 'short'))} AS shortage_discharge_mwh",
                f"count_if(short AND soc_mwh <= 0.01D * energy_mwh + {TOLERANCE}) AS empty_in_shortage",
            )
        )
    )


def shortage_risk_by_hour(unserved: DataFrame) -> DataFrame:
    """Compute shortage frequency and unserved energy per zone, month and hour of day across all weather years."""
    is_shortage = exceeds("unserved_mw")
    return (
        unserved.selectExpr(
            *ZONE_KEY, "month(ts) AS month_no", "hour(ts) AS hour_of_day", "unserved_mw"
        )
        .groupBy(*ZONE_KEY, "month_no", "hour_of_day")
        .agg(
            *exprs(
                "count(*) AS hour_count",
                f"count_if({is_shortage}) AS short_hours",
                f"count_if({is_shortage}) / count(*) AS short_share",
                f"{total('unserved_mw', is_shortage)} AS nse_mwh",
            )
        )
        .selectExpr(
            "*", f"try_divide(nse_mwh, sum(nse_mwh) {over(CASE_KEY)}) AS share_of_case"
        )
    )


def screening_gap(dispatch: DataFrame, outputs: DataFrame) -> DataFrame:
    """Compute the error of the merit-order estimate against a solver's output, per year and unit kind."""
    return (
        dispatch.selectExpr(*UNIT_HOUR_KEY, "kind", "mw AS estimate_mw")
        .join(outputs.hint("merge"), UNIT_HOUR_KEY)
        .groupBy(*CASE_YEAR_KEY, "kind")
        .agg(
            *exprs(
                "count(*) AS pair_count",
                f"{snap_to_zero('sum(estimate_mw)')} AS screening_mwh",
                f"{snap_to_zero('sum(mw)')} AS solver_mwh",
                f"{snap_to_zero('sum(estimate_mw - mw)')} AS bias_mwh",
                f"{snap_to_zero('sum(abs(estimate_mw - mw))')} AS abs_gap_mwh",
                f"{snap_to_zero('max(abs(estimate_mw - mw))')} AS max_gap_mw",
            )
        )
    )


def daily_energy(current: DataFrame) -> DataFrame:
    """Aggregate energy, peak power and completeness per component, quantity and day, from the latest attempts."""
    return (
        current.selectExpr(
            *CASE_YEAR_KEY,
            "date(ts) AS energy_date",
            "component",
            "quantity",
            "mw",
            "attempt",
        )
        .groupBy(*CASE_YEAR_KEY, "energy_date", "component", "quantity")
        .agg(
            *exprs(
                "count(mw) AS value_count",
                "count(*) - count(mw) AS missing_count",
                "count_if(attempt > 1) AS corrected_count",
                f"{snap_to_zero(total('mw'))} AS energy_mwh",
                "max(mw) AS peak_mw",
            )
        )
    )


def shortage_episodes(current: DataFrame) -> DataFrame:
    """Group consecutive hours with unserved demand into episodes per component, from the latest attempts."""
    shortages = current.filter(f"{IS_UNSERVED_OUTPUT} AND {exceeds('mw')}")
    episodes = group_consecutive_hours(
        shortages,
        [*CASE_YEAR_KEY, "component"],
        "sum(mw) AS energy_mwh",
        "max(mw) AS peak_mw",
    )
    return episodes.drop("stretch_no")
