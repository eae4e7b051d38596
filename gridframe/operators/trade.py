"""Hourly results with inter-zonal trade constrained by line limits.

Each hour of each case is a small, independent network-flow problem. Spark aggregates the hour's zones or offers into
one row and resolves the hours in which trade has no effect. The remaining hours are cogrouped by week with the case's
lines, so a grid is serialized to Python once for up to 168 hours, and ``Grid.serve`` solves each hour exactly. Line
flows are needed for every hour, so that path keeps the hours in weekly arrays and ``compute_hourly_flows`` solves
thousands of them in one vectorized batch.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.functions.calendar import week_index
from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import (
    TOLERANCE,
    positive_part,
    snap_to_zero,
    snap_array_to_zero,
    total,
)
from gridframe.functions.power_flow import Grid, GridHours, compute_hourly_flows
from gridframe.keys import CASE_KEY, CASE_YEAR_KEY, HOUR_KEY
from gridframe.operators.joins import hint_merge_join, union_by_name
from gridframe.operators.runs import (
    RUN_SCHEMA,
    union_hours,
    repartition_bundles,
    flat_map_batches,
)
from gridframe.operators.topology import LINE_NUMERIC_COLUMNS, sort_lines
from gridframe.workspace import materialize_all, repartition_across_cores

_RESERVE_NODE = 0
_WEEK_KEY = [*CASE_YEAR_KEY, "week"]

# Solver inputs for one hour, as flat arrays: (zone, MW), (cost, zone, MW), and optional extra lines for that hour only.
_PROBLEM_COLUMNS = ("needs", "offers", "feeders")

# Weeks are batched until their hourly offers and lines reach this count, which bounds the array sizes in a task.
_SOLVER_BATCH_SIZE = 1 << 19


def unserved_with_trade(margins: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute hourly unserved power with isolated zones, with trade within line limits, and with unlimited trade."""
    hourly_df = margins.groupBy(*HOUR_KEY).agg(
        *exprs(
            "sum(shortfall_mw) AS isolated_nse_mw",
            f"least({snap_to_zero(positive_part('-sum(margin_mw)'))}, sum(shortfall_mw)) AS pooled_nse_mw",
            f"{_collect_flat_sql('zone_no, shortfall_mw', 'margin_mw < 0')} AS needs",
            f"{_collect_flat_sql('0, zone_no, margin_mw', 'margin_mw > 0')} AS offers",
        )
    )
    return _clear_market(
        hourly_df, lines, "size(needs) > 0 AND size(offers) > 0"
    ).selectExpr(
        *HOUR_KEY,
        "isolated_nse_mw",
        f"greatest({snap_to_zero('least(unmet_mw, isolated_nse_mw)')}, pooled_nse_mw) AS traded_nse_mw",
        "pooled_nse_mw",
    )


def unserved_with_reserve(
    margins: DataFrame,
    requirement: DataFrame,
    storage_reserve: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Compute the minimum hourly unserved power with trade when regulation reserve takes priority over load.

    ``margins`` must include ``eligible_mw``, the part of a zone's supply that can provide regulation. The case's idle
    storage units provide ``storage_reserve`` at no cost. The remaining requirement is modeled as demand at a virtual
    node, which every zone can supply up to its eligible capacity, so load and reserve compete for the same capacity in
    a single max-flow problem.
    """
    net_requirement_sql = positive_part(
        "coalesce(requirement_mw, 0) - coalesce(storage_mw, 0)"
    )
    hourly_df = (
        margins.groupBy(*HOUR_KEY)
        .agg(
            *exprs(
                "sum(shortfall_mw) AS short_mw",
                "sum(eligible_mw) AS eligible_mw",
                f"sum(least(eligible_mw, {positive_part('margin_mw')})) AS idle_mw",
                f"{_collect_flat_sql('zone_no, greatest(shortfall_mw, eligible_mw - margin_mw)')} AS loads",
                f"{_collect_flat_sql('0, zone_no, greatest(margin_mw, eligible_mw)')} AS offers",
                f"{_collect_flat_sql(f'zone_no, {_RESERVE_NODE}, eligible_mw, 0')} AS feeders",
            )
        )
        .join(
            requirement.join(hint_merge_join(storage_reserve), CASE_KEY, "left"),
            HOUR_KEY,
            "left",
        )
        .selectExpr(
            "*",
            f"least({net_requirement_sql}, eligible_mw) AS held_mw",
            f"concat(loads, array({_RESERVE_NODE}, held_mw)) AS needs",
        )
        .drop("loads")
    )
    return _clear_market(
        hourly_df, lines, "short_mw > 0 OR idle_mw < held_mw"
    ).selectExpr(
        *HOUR_KEY,
        "requirement_mw",
        f"{snap_to_zero(f'{net_requirement_sql} - held_mw')} AS reserve_shortfall_mw",
        f"{snap_to_zero('coalesce(unmet_mw, 0)')} AS nse_mw",
    )


def cost_with_trade(dispatch: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the minimum hourly dispatch cost without and with trade, or null if priced offers cannot meet net load.

    If every zone can meet its own load, trade only lowers the cost when a unit with spare capacity is cheaper than a
    dispatched unit.
    """
    is_priced = "marginal_cost IS NOT NULL AND offer_mw > 0"
    zonal_df = dispatch.groupBy(*HOUR_KEY, "zone_no", "week").agg(
        *exprs(
            "max(net_mw) AS net_mw",
            f"max(net_mw) - {total('mw', is_priced)} AS lacking_mw",
            f"{total('mw * marginal_cost')} AS own_cost",
            "max(marginal_cost) FILTER (WHERE mw > 0) AS dearest_used",
            "min(marginal_cost) FILTER (WHERE mw < offer_mw) AS cheapest_spare",
            f"{_collect_flat_sql('marginal_cost, zone_no, offer_mw', is_priced)} AS offers",
        )
    )
    hourly_df = zonal_df.groupBy(*HOUR_KEY).agg(
        *exprs(
            f"if(sum(lacking_mw) > {TOLERANCE}, NULL, {snap_to_zero('sum(own_cost)')}) AS isolated_cost",
            f"count(*) > 1 AND (sum(lacking_mw) > {TOLERANCE} OR min(cheapest_spare) < max(dearest_used)) AS may_gain",
            f"{_collect_flat_sql('zone_no, net_mw')} AS needs",
            "flatten(collect_list(offers)) AS offers",
        )
    )
    traded_cost_sql = f"if(unmet_mw <= {TOLERANCE}, {snap_to_zero('cost')}, NULL)"
    return _clear_market(hourly_df, lines, "may_gain").selectExpr(
        *HOUR_KEY,
        "isolated_cost",
        f"least({traded_cost_sql}, isolated_cost) AS traded_cost",
    )


def least_cost_flows(
    offers: DataFrame, lines: DataFrame, storage_units: DataFrame
) -> DataFrame:
    """Compute weekly arrays of the non-zero line flows that serve the most load from ``weekly_offers`` at least cost.

    Rooftop surplus is dispatched first and units with no cost data last. Unmet demand stays in its own zone. Scarce
    imports go first to zones with no ``storage_units``, since the others may cover their shortfall from storage. Ties
    are broken by nearest zone, then lowest zone number. Line numbers do not affect the result.
    """

    def solve_flows(weeks: Iterable[tuple[list, list]]) -> Iterator[list[tuple]]:
        for batch in _batch_weeks(
            (case_lines, *_build_week_problem(zones, case_lines))
            for zones, case_lines in weeks
        ):
            for (case_lines, hours, _), flows in zip(
                batch, compute_hourly_flows([problem for *_, problem in batch])
            ):
                line_flows = zip(case_lines, flows.T, flows.T != 0, flows.any(axis=0))
                yield [
                    (name, start, end, hours[mask], mw[mask])
                    for (start, end, _, _, name, *_), mw, mask, has_flow in line_flows
                    if has_flow
                ]

    costs_sql = "transform(units, unit -> if(unit.kind = 'unserved', NULL, nvl(unit.marginal_cost, double('Infinity'))))"
    zone_struct = f"struct(zone_no, ts_run, demand_mw_run, must_run_mw_run, {costs_sql} AS costs, offers) AS zone"
    weekly_df = (
        repartition_bundles(offers.selectExpr(*_WEEK_KEY, zone_struct), *_WEEK_KEY)
        .groupBy(*_WEEK_KEY)
        .agg(*exprs("collect_list(zone) AS zones"))
    )
    for endpoint in ("from_zone", "to_zone"):
        storage_zones = storage_units.selectExpr(
            "case_id", f"zone_no AS {endpoint}", f"zone_no AS stocked_{endpoint}"
        ).distinct()
        lines = lines.join(storage_zones, ["case_id", endpoint], "left")
    line_struct = f"struct({', '.join(LINE_NUMERIC_COLUMNS)}, line_name, stocked_from_zone, stocked_to_zone)"
    grids = lines.groupBy(*CASE_KEY).agg(
        *exprs(f"sort_array(collect_list({line_struct})) AS lines")
    )
    weekly_grids = grids.join(
        offers.select(*_WEEK_KEY).distinct().toDF(*_WEEK_KEY), CASE_KEY
    )
    problems = weekly_df.filter("size(zones) > 1").join(
        hint_merge_join(weekly_grids), _WEEK_KEY
    )
    output_schema = f"line_name string, from_zone int, to_zone int, {RUN_SCHEMA}"
    return flat_map_batches(
        problems, _WEEK_KEY, ["zones", "lines"], solve_flows, output_schema
    )


def net_exports(flows: DataFrame) -> DataFrame:
    """Unpivot each weekly flow array into two rows: unchanged for ``from_zone`` and negated for ``to_zone``."""
    unpivot_sql = "stack(2, from_zone, mw_run, to_zone, transform(mw_run, mw -> -mw)) AS (zone_no, mw_run)"
    return flows.selectExpr(*_WEEK_KEY, "ts_run", unpivot_sql)


def _build_week_problem(
    zones: list[tuple], lines: list[tuple]
) -> tuple[np.ndarray, GridHours]:
    """Return the hours of one case's week and their flow problems, with offers sorted by cost, zone and size."""
    zone_numbers = sorted(
        {zone[0] for zone in zones}
        | {endpoint for line in lines for endpoint in line[:2]}
    )
    node_by_zone = {zone_no: node for node, zone_no in enumerate(zone_numbers)}
    storage_zones = {endpoint for line in lines for endpoint in line[-2:]}
    hours = union_hours(zone[1] for zone in zones)
    costs = np.concatenate(
        [np.full(len(node_by_zone), -np.inf), *(zone[4] for zone in zones)]
    )
    origins = np.arange(len(costs))
    offered = np.zeros((len(hours), len(costs)))
    offset = len(node_by_zone)
    net_load = np.zeros((len(hours), len(node_by_zone)))
    for zone_no, timestamps, demand, must_run, unit_costs, offers in zones:
        hour_idx = (
            slice(None)
            if len(timestamps) == len(hours)
            else hours.searchsorted(timestamps)
        )
        unit_slice = slice(offset, offset := offset + len(unit_costs))
        net_load[hour_idx, node_by_zone[zone_no]] = demand - must_run
        origins[unit_slice], offered[hour_idx, unit_slice] = (
            node_by_zone[zone_no],
            offers.reshape(len(unit_costs), len(timestamps)).T,
        )
    net_load = snap_array_to_zero(net_load)
    residual_demand = np.maximum(net_load, 0.0)
    offered[:, : len(node_by_zone)] = residual_demand - net_load
    is_supply = ~np.isnan(costs)
    sort_keys = np.empty((3, len(hours), is_supply.sum()))
    sort_keys[0], sort_keys[1], sort_keys[2] = (
        offered[:, is_supply],
        origins[is_supply],
        costs[is_supply],
    )
    order = np.lexsort(sort_keys)
    return hours, GridHours(
        ends=np.array(
            [(node_by_zone[line[0]], node_by_zone[line[1]]) for line in lines]
        ),
        limits=np.array([line[2:4] for line in lines]),
        yielding=np.array([zone_no in storage_zones for zone_no in zone_numbers]),
        need=residual_demand,
        origins=origins[is_supply][order],
        offered=sort_keys[0][np.arange(len(hours))[:, None], order],
    )


def _batch_weeks(
    weeks: Iterable[tuple[list, np.ndarray, GridHours]],
) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for lines, hours, problem in weeks:
        batch.append((lines, hours, problem))
        size += problem.offered.size + len(hours) * len(lines)
        if size >= _SOLVER_BATCH_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _collect_flat_sql(fields: str, condition: str = "true") -> str:
    """Build a SQL aggregate that collects ``fields`` from rows matching ``condition`` into a flat, row-major array."""
    return f"flatten(collect_list(array({fields})) FILTER (WHERE {condition}))"


def _clear_market(
    hourly_df: DataFrame, lines: DataFrame, is_tradable: str
) -> DataFrame:
    """Replace each hour's solver inputs with ``unmet_mw`` and ``cost``, which are null unless ``is_tradable`` holds."""
    passthrough_cols = [
        name for name in hourly_df.columns if name not in _PROBLEM_COLUMNS
    ]

    def clear_week(week: pa.Table, case_lines: pa.Table) -> pa.Table:
        unmet, cost, _ = zip(*_solve_hours(week, sort_lines(case_lines)[1]))
        return (
            week.select(passthrough_cols)
            .append_column("unmet_mw", [unmet])
            .append_column("cost", [cost])
        )

    problem_exprs = (
        f"if({is_tradable}, {name}, NULL) AS {name}"
        for name in hourly_df.columns
        if name in _PROBLEM_COLUMNS
    )
    hourly_df, lines = materialize_all(
        hourly_df.selectExpr(*passthrough_cols, *problem_exprs), lines
    )
    schema_df = hourly_df.selectExpr(*passthrough_cols, "0D AS unmet_mw", "0D AS cost")
    solved_df = _solve_by_week(
        hourly_df.filter("needs IS NOT NULL"), lines, clear_week, schema_df
    )
    return union_by_name(
        solved_df, hourly_df.filter("needs IS NULL").select(*passthrough_cols)
    )


def _solve_by_week(
    hourly_df: DataFrame,
    lines: DataFrame,
    solve: Callable[[pa.Table, pa.Table], pa.Table],
    schema_df: DataFrame,
) -> DataFrame:
    """Cogroup each week's hours with their case's lines and apply ``solve``, whose output must match ``schema_df``."""
    hourly_df = hourly_df.selectExpr("*", f"{week_index('ts')} AS week")
    weekly_lines = lines.join(
        hourly_df.select(*_WEEK_KEY).distinct().toDF(*_WEEK_KEY), CASE_KEY
    )
    cogrouped = (
        repartition_across_cores(hourly_df, *_WEEK_KEY)
        .groupBy(*_WEEK_KEY)
        .cogroup(repartition_across_cores(weekly_lines, *_WEEK_KEY).groupBy(*_WEEK_KEY))
    )
    return cogrouped.applyInArrow(solve, schema_df.schema.toNullable())


def _solve_hours(
    hours: pa.Table, packed_lines: np.ndarray
) -> Iterator[tuple[float, float, list[float]]]:
    """Yield each hour's unmet MW, cost and line flows, accepting the cheapest offers first."""
    grid = Grid(packed_lines)
    feeders = (
        _unpack_records(hours["feeders"], 4)
        if "feeders" in hours.column_names
        else None
    )
    for (zones, demand), (costs, origins, offered) in zip(
        _unpack_records(hours["needs"], 2), _unpack_records(hours["offers"], 3)
    ):
        if feeders:
            grid = Grid(
                np.concatenate([packed_lines, np.transpose(next(feeders)).ravel()])
            )
        accepted, flows = grid.serve(
            dict(zip(map(int, zones), demand)), zip(map(int, origins), offered)
        )
        yield sum(demand) - sum(accepted), sum(
            [cost * mw for cost, mw in zip(costs, accepted) if mw], 0.0
        ), flows


def _unpack_records(
    column: pa.ChunkedArray, num_fields: int
) -> Iterator[list[list[float]]]:
    """Unpack each hour's flat array into one list per field, with the records sorted in ascending order."""
    list_array = column.combine_chunks()
    fields, counts = (
        list_array.flatten().to_numpy().reshape(-1, num_fields).T,
        list_array.value_lengths().to_numpy() // num_fields,
    )
    fields = fields[
        :, np.lexsort([*fields[::-1], np.repeat(np.arange(len(counts)), counts)])
    ].tolist()
    return (
        [field[start:end] for field in fields]
        for start, end in pairwise([0, *np.cumsum(counts).tolist()])
    )
