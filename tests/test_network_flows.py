"""Test islands, transfer capability and trade against a brute-force enumeration of all network cuts."""

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.functions.power_flow import Grid
from gridframe.operators import topology
from gridframe.plans.model import GridModel
from gridframe.queries import dispatch, network
from gridframe.queries.statements import get_statement
from tests.comparison import assert_same_rows, run_sql
from tests.tables import grouped

HOUR_KEY = ("case_id", "weather_year", "ts")


def subsets(zones):
    return [
        set(subset)
        for size in range(len(zones) + 1)
        for subset in combinations(zones, size)
    ]


@pytest.fixture(scope="module")
def cuts(mixed_dir):
    """Map each case ID to a list of (zone subset, import capacity) pairs, one for every subset of its zones."""
    lines = grouped(mixed_dir, "interchange_limits", "case_id")
    cuts_by_case = {}
    for case_key, zones in grouped(mixed_dir, "grid_zones", "case_id").items():
        zone_nos = {zone.zone_no for zone in zones}
        arcs = [
            (line.from_zone, line.to_zone, line.forward_mw) for line in lines[case_key]
        ]
        arcs += [
            (line.to_zone, line.from_zone, line.reverse_mw) for line in lines[case_key]
        ]
        cuts_by_case[case_key[0]] = [
            (
                subset,
                sum(
                    max(mw or 0, 0)
                    for src, dst, mw in arcs
                    if dst in subset and src in zone_nos - subset
                ),
            )
            for subset in subsets(zone_nos)
        ]
    return cuts_by_case


def min_unmet_demand(case_cuts, balance):
    """Return the minimum unmet demand: by max-flow min-cut, the largest deficit of any zone subset after imports."""
    return max(
        -sum(balance.get(zone, 0) for zone in subset) - import_limit
        for subset, import_limit in case_cuts
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    lines=st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(0, 3), st.integers(0, 2), st.integers(0, 2)
        ),
        max_size=4,
    ),
    demand=st.lists(st.integers(0, 3), min_size=4, max_size=4),
    offers=st.lists(
        st.tuples(st.integers(-2, 9), st.integers(0, 3), st.integers(0, 3)), max_size=6
    ),
)
def test_merit_order_dispatch_finds_the_min_cost_flow(lines, demand, offers):
    offers = sorted(offers + [(100, zone, 3) for zone in range(4)])

    def compute_generation(flows):
        generation = list(demand)
        for (src, dst, _, _), mw in zip(lines, flows):
            generation[src] += mw
            generation[dst] -= mw
        return generation

    def compute_cost(flows):
        supply_curves = [
            [
                cost
                for cost, offer_zone, mw in offers
                if offer_zone == zone
                for _ in range(mw)
            ]
            for zone in range(4)
        ]
        pairs = list(zip(supply_curves, compute_generation(flows)))
        is_feasible = all(0 <= mw <= len(costs) for costs, mw in pairs)
        return sum(sum(costs[:mw]) for costs, mw in pairs) if is_feasible else np.inf

    dispatched, flows = Grid(np.array(lines, dtype=float)).serve(
        dict(enumerate(demand)), [offer[1:] for offer in offers]
    )
    candidate_flows = product(
        *(range(-reverse, forward + 1) for _, _, forward, reverse in lines)
    )
    assert sum(offer[0] * mw for offer, mw in zip(offers, dispatched)) == min(
        map(compute_cost, candidate_flows)
    )
    assert all(-line[3] <= mw <= line[2] for line, mw in zip(lines, flows))
    assert compute_generation(flows) == [
        sum(mw for offer, mw in zip(offers, dispatched) if offer[1] == zone)
        for zone in range(4)
    ]


def test_islands_match_sql_when_networks_span_multiple_tasks(spark, mixed_dir):
    model = GridModel.from_parquet(spark, mixed_dir)
    islands = topology.grid_islands(model.zones, model.usable_lines, zones_per_task=2)
    assert_same_rows(
        islands.toArrow(), run_sql(mixed_dir, get_statement("grid_islands"))
    )


def test_transfer_capability_equals_min_cut(spark, mixed_dir, cuts):
    def compute_min_cut(case_id, source, sink):
        if 1 not in cuts[case_id][-1][0]:
            return 0
        return min(
            import_limit
            for subset, import_limit in cuts[case_id]
            if sink in subset and source not in subset
        )

    rows = network.transfer_capability(spark, mixed_dir).collect()
    assert len(rows) == sum(len(case_cuts[-1][0] - {1}) for case_cuts in cuts.values())
    for case_id, zone, *capabilities in rows:
        assert capabilities == pytest.approx(
            [compute_min_cut(case_id, 1, zone), compute_min_cut(case_id, zone, 1)],
            abs=1e-6,
        )


def test_unserved_energy_with_trade_matches_min_cut(spark, mixed_dir, cuts):
    zones_by_hour = grouped(mixed_dir, "zonal_supply_margin", *HOUR_KEY)
    rows = dispatch.unserved_energy_with_trade(spark, mixed_dir).collect()
    assert len(rows) == len(zones_by_hour) and any(
        row.pooled_nse_mw < row.traded_nse_mw < row.isolated_nse_mw for row in rows
    )
    for row in rows:
        margins = {zone.zone_no: zone.margin_mw for zone in zones_by_hour[row[:3]]}
        isolated = sum(max(-mw, 0) for mw in margins.values())
        pooled = max(-sum(margins.values()), 0)
        assert row[3:] == pytest.approx(
            (isolated, min_unmet_demand(cuts[row.case_id], margins), pooled), abs=1e-6
        )


def test_unserved_energy_with_reserve_matches_min_cut(spark, mixed_dir, cuts):
    zones = grouped(mixed_dir, "zonal_supply_margin", *HOUR_KEY)
    offers = grouped(mixed_dir, "accepted_offers", *HOUR_KEY)
    requirements = grouped(mixed_dir, "regulation_requirement", *HOUR_KEY)
    fleets = grouped(mixed_dir, "built_resources", "case_id")
    rows = dispatch.unserved_energy_with_reserve(spark, mixed_dir).collect()
    reserve_binding_hours = 0
    for row in rows:
        reserve_units = {
            unit.resource: unit for unit in fleets[row[:1]] if (unit.reg_max or 0) > 0
        }
        eligible = [
            offer for offer in offers[row[:3]] if offer.resource in reserve_units
        ]
        storage_mw = sum(
            max(unit.capacity_mw or 0, 0)
            for unit in reserve_units.values()
            if unit.kind == "storage"
        )
        required_mw = max(
            sum(req.requirement_mw or 0 for req in requirements[row[:3]]) - storage_mw,
            0,
        )
        held_mw = min(required_mw, sum(offer.offer_mw for offer in eligible))

        # Each zone subset must hold any reserve that the units outside it cannot provide.
        adjusted_cuts = [
            (
                subset,
                import_limit
                - max(
                    held_mw
                    - sum(
                        offer.offer_mw
                        for offer in eligible
                        if offer.zone_no not in subset
                    ),
                    0,
                ),
            )
            for subset, import_limit in cuts[row.case_id]
        ]
        margins = {zone.zone_no: zone.margin_mw for zone in zones[row[:3]]}
        assert row[4:] == pytest.approx(
            (required_mw - held_mw, min_unmet_demand(adjusted_cuts, margins)), abs=1e-6
        )
        reserve_binding_hours += (
            row.nse_mw > min_unmet_demand(cuts[row.case_id], margins) + 1e-6
        )
    assert len(rows) == len(zones) and reserve_binding_hours > 10


def test_dispatch_cost_prices_each_offer_by_incremental_load_served(
    spark, mixed_dir, cuts
):
    def compute_min_cost(case_cuts, loads, offers):
        balance = defaultdict(float, {zone.zone_no: -zone.net_mw for zone in loads})
        cost = 0
        unmet = min_unmet_demand(case_cuts, balance)
        priced_offers = [offer for offer in offers if offer.marginal_cost is not None]
        for offer in sorted(priced_offers, key=lambda offer: offer.marginal_cost):
            balance[offer.zone_no] += offer.offer_mw
            prev_unmet = unmet
            unmet = min_unmet_demand(case_cuts, balance)
            cost += offer.marginal_cost * (prev_unmet - unmet)
        return cost if unmet <= 1e-6 else np.nan

    loads = grouped(mixed_dir, "net_load", *HOUR_KEY)
    offers = grouped(mixed_dir, "accepted_offers", *HOUR_KEY)
    rows = dispatch.dispatch_cost_with_trade(spark, mixed_dir).collect()
    assert len(rows) == len(loads) and any(row.isolated_cost is None for row in rows)
    for row in rows:
        isolated_cuts = [(subset, 0) for subset, _ in cuts[row.case_id]]
        expected = [
            compute_min_cost(case_cuts, loads[row[:3]], offers[row[:3]])
            for case_cuts in (isolated_cuts, cuts[row.case_id])
        ]
        assert np.array(row[3:], dtype=float) == pytest.approx(
            expected, rel=1e-9, abs=1e-5, nan_ok=True
        )
