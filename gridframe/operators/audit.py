"""Validate a schedule against model constraints: balance, flow limits, storage, reserves, output limits and cycling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridframe.functions.calendar import whole_hours_between
from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    sql_literal,
    over,
)
from gridframe.functions.numeric import exceeds, positive_part, snap_to_zero, total
from gridframe.keys import (
    CASE_YEAR_KEY,
    HOUR_KEY,
    LINE_KEY,
    LINE_HOUR_KEY,
    UNIT_KEY,
    UNIT_HOUR_KEY,
    UNIT_YEAR_KEY,
    ZONE_HOUR_KEY,
)
from gridframe.operators.bundles import by_week, regrouped
from gridframe.operators.fleet import MINUTES_PER_HOUR
from gridframe.operators.joins import hint_merge_join, union_by_name
from gridframe.operators.schedule import ROUTE_KEY

# Amount by which a flow exceeds its forward or reverse limit. ``greatest`` ignores null limits.
FLOW_EXCESS = snap_to_zero("greatest(0D, mw - forward_mw, -mw - reverse_mw)")


def area_balance(
    schedule: DataFrame, known_routes: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Compare supply, storage and net imports with demand in each zone, for the hours in which the case has a schedule.

    Each line is exploded into one route per endpoint, so a single join assigns its flow to both zones. A single shuffle
    by week then aggregates the schedule with the demand and must-run availability in ``inputs``, and also determines
    whether each hour was solved.
    """
    signed_zones = """if(quantity = 'flow',
                 array(struct(to_zone AS booked_zone, 1 AS sign), struct(from_zone AS booked_zone, -1 AS sign)),
                 array(struct(zone_no AS booked_zone, if(quantity = 'charge', -1, 1) AS sign)))"""
    injections = schedule.join(
        known_routes.selectExpr(*ROUTE_KEY, f"inline({signed_zones})"), ROUTE_KEY
    ).selectExpr(*HOUR_KEY, "booked_zone AS zone_no", "quantity", "sign * mw AS mw")
    return (
        union_by_name(
            injections, inputs.selectExpr(*ZONE_HOUR_KEY, "demand_mw", "available_mw")
        )
        .transform(by_week, "mw", "demand_mw", "available_mw")
        .groupBy(*ZONE_HOUR_KEY, "week")
        .agg(
            *exprs(
                snap_to_zero(total("mw", "quantity = 'output'")) + " AS generation_mw",
                snap_to_zero(total("mw", "quantity IN ('charge', 'discharge')"))
                + " AS storage_mw",
                snap_to_zero(total("mw", "quantity = 'flow'")) + " AS import_mw",
                total("available_mw") + " AS must_run_mw",
                "max(demand_mw) AS demand_mw",
                "count(mw) > 0 AS scheduled",
            )
        )
        .selectExpr("*", f"max(scheduled) {over([*HOUR_KEY, 'week'])} AS solved")
        .filter("solved AND demand_mw IS NOT NULL")
        .selectExpr(
            "* EXCEPT (week, scheduled, solved)",
            f"{snap_to_zero('generation_mw + must_run_mw + storage_mw + import_mw - demand_mw')} AS residual_mw",
        )
    )


def audit_flow_limits(flows: DataFrame, limits: DataFrame) -> DataFrame:
    """Check each scheduled flow against its directional limits and line rating."""
    return flows.join(hint_merge_join(limits), LINE_KEY).selectExpr(
        *LINE_HOUR_KEY,
        "mw",
        f"{FLOW_EXCESS} AS excess_mw",
        f"{exceeds('abs(mw)', 'rating_mw')} AS over_rating",
    )


def interface_flows(flows: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the signed flow over each interface and check it against the allowed range."""
    return (
        flows.join(
            hint_merge_join(members.filter("flow_sign IS NOT NULL AND line_known")),
            LINE_KEY,
        )
        .groupBy(*HOUR_KEY, "flow_group")
        .agg(
            *exprs(
                "int(count(*)) AS lines_reporting",
                f"{snap_to_zero('sum(flow_sign * mw)')} AS mw",
                "max(max_mw) AS cap",
            )
        )
        .selectExpr(
            "* EXCEPT (cap)",
            f"{snap_to_zero('greatest(0D, -mw, mw - cap)')} AS excess_mw",
        )
    )


def storage_state(
    schedule: DataFrame, storage_units: DataFrame, *extra_columns: str
) -> DataFrame:
    """Reconstruct each storage unit's state of charge and flag infeasible operation.

    The state of charge starts at zero each year and is not clamped. ``extra_columns`` lists storage unit attributes
    to include in the output.
    """
    energy_delta = "charge_mw * eff_in - try_divide(discharge_mw, eff_out)"
    storage_schedule = schedule.filter("quantity IN ('charge', 'discharge')")
    return (
        regrouped(
            storage_schedule.selectExpr(
                *HOUR_KEY, "component AS resource", "quantity", "mw"
            ),
            UNIT_KEY,
            "ts",
            "mw",
        )
        .join(hint_merge_join(storage_units), UNIT_KEY)
        .groupBy(*UNIT_HOUR_KEY)
        .agg(
            *exprs(
                total("mw", "quantity = 'charge'") + " AS charge_mw",
                total("mw", "quantity = 'discharge'") + " AS discharge_mw",
                *(
                    f"max({name}) AS {name}"
                    for name in (
                        "zone_no",
                        "capacity_mw",
                        "energy_mwh",
                        "eff_in",
                        "eff_out",
                    )
                ),
            )
        )
        .selectExpr(
            "*",
            f"sum({energy_delta}) {over(UNIT_YEAR_KEY, 'ts', FRAME_THROUGH_CURRENT_ROW)} AS level",
        )
        .selectExpr(
            *UNIT_HOUR_KEY,
            "charge_mw",
            "discharge_mw",
            f"{snap_to_zero('level')} AS soc_mwh",
            f"{exceeds('-level')} OR {exceeds('level', 'energy_mwh')} AS out_of_range",
            f"{exceeds('greatest(charge_mw, discharge_mw)', 'capacity_mw')} AS over_power",
            f"{exceeds('least(charge_mw, discharge_mw)')} AS simultaneous",
            *extra_columns,
        )
    )


def regulation_headroom(
    schedule: DataFrame,
    known_routes: DataFrame,
    members: DataFrame,
    availability: DataFrame,
    requirement: DataFrame,
) -> DataFrame:
    """Compare the unused upward capacity of the regulation ``members`` with the hourly requirement.

    Headroom is installed capacity minus weather-related derating minus scheduled output. Using three sums avoids
    generating a row per member and hour. The result is an upper bound, because storage counts regardless of its state
    of charge.
    """
    sign_expr = (
        "CASE WHEN reg_max > 0 THEN if(quantity = 'charge', -1, 1) ELSE 0 END AS sign"
    )
    used_capacity = schedule.join(
        known_routes.selectExpr(*ROUTE_KEY, sign_expr), ROUTE_KEY
    ).selectExpr(*HOUR_KEY, "sign * mw AS used_mw")
    unavailable_capacity = availability.selectExpr(
        *HOUR_KEY,
        f"{positive_part('capacity_mw')} - {positive_part('available_mw')} AS withheld_mw",
    )
    installed_capacity = members.groupBy("case_id").agg(
        *exprs(f"sum({positive_part('capacity_mw')}) AS installed_mw")
    )
    return (
        by_week(
            union_by_name(used_capacity, unavailable_capacity), "used_mw", "withheld_mw"
        )
        .groupBy(*HOUR_KEY, "week")
        .agg(*exprs(f"sum(used_mw) + {total('withheld_mw')} AS taken_mw"))
        .filter("taken_mw IS NOT NULL")
        .join(requirement, HOUR_KEY)
        .join(installed_capacity, "case_id", "left")
        .selectExpr(
            *HOUR_KEY,
            f"{snap_to_zero('coalesce(installed_mw, 0) - taken_mw')} AS headroom_mw",
            "requirement_mw",
            f"{snap_to_zero('if(headroom_mw >= requirement_mw, 0D, requirement_mw - headroom_mw)')} AS shortfall_mw",
        )
    )


def output_limit_audit(
    outputs: DataFrame, units: DataFrame, availability: DataFrame
) -> DataFrame:
    """Compute how far each generator's output is below 0 or above its availability. Minimum power is not enforced."""
    hourly_limits = availability.selectExpr(
        *UNIT_HOUR_KEY, f"{positive_part('available_mw')} AS hourly_mw"
    )
    generators = units.filter("kind NOT IN ('must_run', 'storage')")
    outputs_and_limits = union_by_name(
        outputs.selectExpr(*UNIT_HOUR_KEY, "mw", "true AS scheduled"), hourly_limits
    )
    return (
        regrouped(outputs_and_limits, UNIT_KEY, "ts", "mw", "hourly_mw")
        .groupBy(*UNIT_HOUR_KEY)
        .agg(
            *exprs(
                *(f"max({name}) AS {name}" for name in ("mw", "hourly_mw", "scheduled"))
            )
        )
        .filter("scheduled")
        .join(hint_merge_join(generators), UNIT_KEY)
        .selectExpr(
            *UNIT_HOUR_KEY,
            "kind",
            "mw",
            f"coalesce(hourly_mw, {positive_part('capacity_mw')}) AS limit_mw",
            f"{snap_to_zero('greatest(0D, -mw, mw - limit_mw)')} AS excess_mw",
        )
    )


def audit_cycling(outputs: DataFrame, thermal_units: DataFrame) -> DataFrame:
    """Count starts and the ramp, minimum power and minimum up/down time violations of a dispatch without commitment.

    Only values exactly one hour apart are compared. An on or off period is checked only if it both starts and ends
    with an observed state transition, because its duration is otherwise unknown.
    """
    time_window = over(UNIT_YEAR_KEY, "ts")
    period_start = "if(NOT coalesce(is_on = was_on, false), struct(ts, was_on IS NOT NULL AS switched), NULL)"
    ramp_limit_template = f"{MINUTES_PER_HOUR} * {{}} * capacity_mw"
    is_ramp_violation = (
        f"{exceeds('mw - before_mw', ramp_limit_template.format('ramp_up_pu_min'))}"
        f" OR {exceeds('before_mw - mw', ramp_limit_template.format('ramp_down_pu_min'))}"
    )
    return (
        outputs.join(hint_merge_join(thermal_units), UNIT_KEY)
        .selectExpr(
            "*",
            f"if(ts - lag(ts) {time_window} = INTERVAL 1 HOUR, lag(mw) {time_window}, NULL) AS before_mw",
        )
        .selectExpr(
            "*",
            f"{exceeds('mw')} AS is_on",
            f"if(before_mw IS NULL, NULL, {exceeds('before_mw')}) AS was_on",
        )
        .selectExpr(
            "*",
            f"last({period_start}, true) {over(UNIT_YEAR_KEY, 'ts', FRAME_BEFORE_CURRENT_ROW)} AS spell",
        )
        .selectExpr(
            "*",
            f"if(spell.switched, {whole_hours_between('spell.ts', 'ts')}, NULL) AS spell_hours",
        )
        .groupBy(*UNIT_YEAR_KEY)
        .agg(
            *exprs(
                "count_if(is_on AND NOT was_on) AS start_count",
                "count_if(is_on AND NOT was_on) * max(startup_cost) AS start_cost",
                f"count_if({is_ramp_violation}) AS ramp_faults",
                f"count_if(is_on AND {exceeds('min_pu * capacity_mw', 'mw')}) AS below_min_hours",
                "count_if(was_on AND NOT is_on AND spell_hours < up_time_h) AS short_up_spells",
                "count_if(is_on AND NOT was_on AND spell_hours < down_time_h) AS short_down_spells",
            )
        )
    )


def audit_summary(
    current_deliveries: DataFrame,
    violations: Mapping[str, DataFrame],
    notices: Mapping[str, DataFrame],
) -> DataFrame:
    """Count findings by type per delivered year. A year passes with no ``violations``; ``notices`` are informational."""
    findings = {**violations, **notices}
    tagged_dfs = [
        df.selectExpr(*CASE_YEAR_KEY, f"{sql_literal(name)} AS finding")
        for name, df in findings.items()
    ]
    return (
        union_by_name(current_deliveries.selectExpr(*CASE_YEAR_KEY), *tagged_dfs)
        .groupBy(*CASE_YEAR_KEY)
        .agg(
            *exprs(
                *(
                    f"count_if(finding = {sql_literal(name)}) AS {name}"
                    for name in findings
                )
            )
        )
        .selectExpr("*", f"{' + '.join(violations)} = 0 AS passed")
    )
