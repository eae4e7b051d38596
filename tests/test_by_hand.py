"""Query tests on small cases with hand-computed results, covering ties, missing hours and null limits."""

from datetime import datetime

import pytest

from gridframe.queries.catalog import QUERIES
from gridframe.sources.layout import EXPANSION_PATH, REQUIRED_PATHS
from tests.running import run_selected
from tests.small_cases import ABSENT, CaseBuilder
from tests.tables import delivery_time, hour, collect_rows

NAN = float("nan")
LOSSLESS = {"eff_up": 1, "eff_down": 1}
EXAMPLES = {}


def example(build):
    """Register a function, named after its query, that returns the input cases and the expected rows."""
    EXAMPLES[build.__name__] = build()
    return build


def collected_delivery_time(minute) -> datetime:
    return delivery_time(minute).astimezone().replace(tzinfo=None)


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    data_dirs = {
        name: cases.write(tmp_path_factory.mktemp(name))
        for name, (cases, _) in EXAMPLES.items()
    }
    return run_selected(
        request, lambda name: collect_rows(QUERIES[name](spark, data_dirs[name]))
    )


@example
def hourly_series():
    cases = (
        CaseBuilder()
        .case(1, hours=2, years=2)
        .column("wind", [0.5, NAN, ABSENT, 0.7, 0.9], "variability")
    )
    cases.case(2, hours=1, years=2, carry=False).column("gas", [3], "fuels")
    return cases, [
        (1, 1998, hour(0), "demand", "Voll", 1, 1000),
        (1, 1998, hour(0), "variability", "wind", 1, 0.5),
        (1, 1998, hour(1), "variability", "wind", 2, None),
        (1, 1999, hour(1, 1999), "variability", "wind", 4, 0.7),
        (2, 1998, hour(0), "demand", "Voll", 1, 1000),
        (2, 1999, hour(0, 1999), "demand", "Voll", 1, 1000),
    ]


@example
def demand_extract():
    cases = (
        CaseBuilder()
        .case(1, hours=1)
        .demand([10], [20])
        .column("Appended", [None])
        .case(2, hours=1)
        .demand([5])
    )
    return cases, [
        (1, 1998, hour(0), "Appended", 2, None, False),
        (1, 1998, hour(0), "Demand_MW_z2", 1, 20, False),
        (2, 1998, hour(0), "Demand_MW_z1", 1, 5, True),
    ]


@example
def case_fleet_diff():
    cases = (
        CaseBuilder()
        .case(1, base=1)
        .unit("old", "thermal", 30)
        .unit("blank", "vre", None)
        .unit("zero", "vre", None)
    )
    cases.unit("store", "storage", 5, mwh=10).case(2, base=1).unit(
        "blank", "vre", None
    ).unit("zero", "vre", 0)
    cases.unit("store", "storage", 5, mwh=25).unit("new", "hydro", 7).case(
        3, base=9
    ).unit("orphan", "vre", 1)
    return cases, [
        (2, "new", 1, "added", "hydro", None, 7, 7, 0),
        (2, "old", 1, "removed", "thermal", 30, None, -30, 0),
        (2, "store", 1, "changed", "storage", 5, 5, 0, 15),
        (2, "zero", 1, "changed", "vre", None, 0, 0, 0),
    ]


@example
def fuel_consumption():
    fuel_curve = {
        "pwfu_heat_rate_mmbtu_per_mwh_1": 2,
        "pwfu_fuel_usage_zero_load_mmbtu_per_h": 5,
    }
    cases = CaseBuilder().case(1, header=()).column("Time_Index", [0], "fuels")
    cases.column("gas", [99, 1, 2, 6], "fuels").column("oil", [99, 4], "fuels")
    cases.unit("a", "thermal", 50, fuel="gas", **fuel_curve).unit(
        "b", "thermal", 50, fuel="oil", **fuel_curve
    )
    cases.unit("c", "thermal", 50, fuel="gas").feed("a", [10, 0, 20]).feed(
        "b", [1, 1]
    ).feed("c", [9])
    return cases, [
        (1, 1998, "gas", 2, 30, 70, 210, 25 * 1 + 45 * 6),
        (1, 1998, "oil", 2, 2, 14, 56, None),
    ]


@example
def generation_mix():
    cases = (
        CaseBuilder()
        .case(1)
        .demand([0])
        .unit("a", "thermal", 50, mover="CC")
        .unit("b", "thermal", None)
    )
    cases.unit("s", "storage", 20, mover="BA").feed("a", [50, 10]).feed(
        "b", [20, None]
    ).feed("VoLL_1", [99])
    cases.feed("s", [20], "discharge").feed("s", [0, 7], "charge")
    return cases, [
        (1, 1998, "kind", "storage", None, 1, 20, 0.2, 1),
        (1, 1998, "kind", "thermal", None, 2, 80, 0.8, 0.8),
        (1, 1998, "mover", "storage", "BA", 1, 20, 0.2, 1),
        (1, 1998, "mover", "thermal", "CC", 1, 60, 0.6, 0.6),
        (1, 1998, "mover", "thermal", None, 1, 20, 0.2, None),
        (1, 1998, "total", None, None, 3, 100, 1, round(100 / 120, 9)),
    ]


@example
def line_congestion():
    cases = (
        CaseBuilder()
        .case(1)
        .demand([], [])
        .lines((1, 2, 10, 1, 0.5), (1, 2, None, 1, 1), (2, 1, 4, 1, 1))
    )
    cases.feed("1", [10, 0, ABSENT, -5, -4, 3], "flow").feed("2", [500], "flow").feed(
        "3", [4, 9], "flow"
    )
    return cases, [
        (1, 1998, "1", 5, 13, 9, 2, 2, 1),
        (1, 1998, "2", 1, 500, 0, 0, 0, 3),
        (1, 1998, "3", 2, 13, 0, 2, 0, 1),
    ]


@example
def thermal_cycling_audit():
    limits = {
        "min_power": 0.3,
        "ramp_up_percentage": 0.5,
        "ramp_dn_percentage": 0.4,
        "up_time": 2,
        "down_time": 2,
    }
    output = [0, 60, 0, 20, 50, 0, ABSENT, 100]
    cases = (
        CaseBuilder()
        .case(1)
        .unit("a", "thermal", 100, start_cost_per_mw=3, **limits)
        .unit("free", "thermal", 100)
    )
    return cases.feed("a", output).feed("free", output), [
        (1, 1998, "a", 2, 600, 3, 1, 1, 1),
        (1, 1998, "free", 2, None, 0, 0, 0, 0),
    ]


@example
def storage_utilisation():
    cases = (
        CaseBuilder()
        .case(1)
        .demand([0])
        .unit("s", "storage", 20, mwh=10, eff_up=0.5, eff_down=0.8)
    )
    cases.unit("blank", "storage", 20).feed("s", [20, 0, 0], "charge").feed(
        "s", [0, 4, 4], "discharge"
    )
    cases.feed("blank", [ABSENT, 1], "discharge").feed("VoLL_1", [0, 3, 3, 3])
    return cases, [
        (1, 1998, "blank", 0, 1, None, None, 1, 1, 0),
        (1, 1998, "s", 20, 8, 1, 10, 2, 8, 1),
    ]


@example
def shortage_risk_by_hour():
    cases = (
        CaseBuilder()
        .case(1)
        .demand([0])
        .feed("VoLL_1", [6, None])
        .feed("VoLL_1", [-1], year=1999)
    )
    cases.feed("VoLL_1", [2], start=31 * 24 + 5).case(2).demand([0]).feed(
        "VoLL_1", [1e-7]
    )
    return cases, [
        (1, 1, 1, 0, 2, 1, 0.5, 6, 0.75),
        (1, 1, 2, 5, 1, 1, 1, 2, 0.25),
        (2, 1, 1, 0, 1, 0, 0, 0, None),
    ]


@example
def screening_gap():
    cases = (
        CaseBuilder()
        .case(1)
        .demand([30, 80, 10])
        .unit("w", "vre", 100, factors=[0.5] * 3, var_om_cost_per_mwh=0)
    )
    cases.feed("w", [40, 45, None, 9]).feed("VoLL_1", [0, 10]).case(2).demand([5])
    return cases, [
        (1, 1998, "unserved", 2, 30, 10, 20, 20, 20),
        (1, 1998, "vre", 2, 80, 85, -5, 15, 10),
    ]


@example
def peak_hour_capacity_credit():
    # Two of the 21 hours are peak hours. Three tie at a residual load of 90 MW, so the earliest two are selected.
    cases = CaseBuilder().case(1, hours=21).demand([92, 94, 99, *[10] * 18])
    cases.unit("w", "vre", 10, factors=[0.2, 0.4, 0.9, *[0.5] * 18]).unit(
        "unbuilt", "vre", None, factors=[None, 1, 0]
    )
    return cases, [
        (1, "unbuilt", "vre", 1, 1, 0.5, None),
        (1, "w", "vre", 2, 0.3, 0.5, 3),
    ]


@example
def renewable_droughts():
    low_cf = [0.1] * 5
    cases = (
        CaseBuilder()
        .case(1, hours=24)
        .unit("w", "vre", 30, factors=[*low_cf, 0.04, 0.15, *low_cf, None, *low_cf])
    )
    return cases.unit("unbuilt", "vre", 0, factors=[1] * 24), [
        (1, 1998, hour(0), hour(5), 6, 0.09, 0.04)
    ]


@example
def renewable_firm_equivalent():
    # Without wind the shortfalls are 20 and 10 MW. Wind cuts the total to 12 MWh, as would 9 MW of firm capacity.
    cases = (
        CaseBuilder()
        .case(1)
        .demand([20, 10])
        .unit("w", "vre", 40, factors=[0.2, 0.5])
        .unit("idle", "vre", 0)
    )
    return cases, [(1, "idle", 1, 0, 12, 0, None), (1, "w", 1, 40, 12, 9, 0.225)]


@example
def storage_energy_need():
    cases = (
        CaseBuilder()
        .case(1, hours=3, years=2)
        .demand([0, 14, None, 15, 8, 4], [1])
        .unit("a", "thermal", 10)
    )
    return cases.unit("b", "thermal", 10, zone=2), [
        (1, 1, 9, 5, 1, 4),
        (1, 2, 0, 0, 0, 0),
    ]


@example
def series_quality_profile():
    cases = (
        CaseBuilder()
        .case(1)
        .column("w", [0.5, 0.5, None, 0.5, 1.5, ABSENT, -1, 0, 0, 0], "variability")
    )
    return cases.column("Time_Index", [2], "variability").column(
        "W", [None], "variability"
    ), [
        (1, "demand", "Voll", 1, 0, 1000, 1000, 1000, 0, None, 1),
        (1, "variability", "Time_Index", 1, 0, 2, 2, 2, 0, None, 1),
        (1, "variability", "W", 1, 1, None, None, None, 0, None, 0),
        (1, "variability", "w", 9, 1, -1, 1.5, 0.25, 2, 1, 2),
    ]


@example
def grid_islands():
    usable = [(3, 2, 5, 0, 1), (3, 4, 5, 1, None)]
    unusable = [(1, 2, None, 1, 1), (1, 9, 5, 1, 1), (1, 1, 5, 1, 1)]
    cases = CaseBuilder().case(1).demand([], [], [], []).lines(*usable, *unusable)
    return cases, [
        (1, 1, 1, 1, 0, True),
        (1, 2, 2, 3, 0, False),
        (1, 3, 2, 3, 1, False),
        (1, 4, 2, 3, 2, False),
    ]


def result_years():
    lines = [(23, "1,9"), (24, "2,9"), (24, "5,9"), (26, "3,9"), ("noon", "1,9")]
    cases = CaseBuilder().result(
        "results_1998", "thermal", "VoLL_1,gas", lines, minute=1
    )
    cases.result("results1999", "thermal", "VoLL_1", [(0, 12)], minute=5).result(
        "results_2000", "thermal", "voll", []
    )
    cases.result("results_1998_rerun", "thermal", "VoLL_1", [(0, 0)], minute=3)
    return cases.result("results1999", "thermal", "VoLL_1", [(0, 12)], minute=5).result(
        "logs", "flow", "1", [], 9
    )


@example
def adequacy_metrics():
    return result_years(), [(1, 3, 8, 2, 1, 2, 1998, 12)]


@example
def shortage_events():
    return result_years(), [
        (1, "results1999", hour(0), 1999, 1, hour(0), 1, 12, 12),
        (1, "results_1998", hour(23), 1998, 1, hour(24), 2, 3, 2),
        (1, "results_1998", hour(26), 1998, 2, hour(26), 1, 3, 3),
    ]


@example
def stream_unserved_energy():
    return result_years(), [(1, 4, 2, 24, 12, collected_delivery_time(5))]


@example
def stream_case_readiness():
    cases = CaseBuilder()
    first_path = REQUIRED_PATHS[0]
    for case_id, revised_at in ((1, 16), (2, 17)):
        cases.case(case_id).file(first_path, revised_at, revision=2).file(
            "notes.txt", 99
        )
        for minute, path in enumerate(REQUIRED_PATHS):
            cases.file(path, minute)
    cases.case(3).file(first_path, 0).file(first_path, 0).file(EXPANSION_PATH, 1).file(
        first_path.upper(), 2
    )
    ready_at = collected_delivery_time(16)
    return cases, [
        (1, 17, ready_at, 0, "ready"),
        (2, 17, ready_at, 1, "revised"),
        (3, 1, None, 0, "waiting"),
    ]


@example
def validate_attributes():
    numeric_cols = "min_power ramp_up_percentage ramp_dn_percentage start_cost_per_mw up_time down_time reg_max rsv_max"
    cases = (
        CaseBuilder()
        .case(1)
        .unit("gas", "thermal", 1, **dict.fromkeys(numeric_cols.split(), 0))
        .unit("pv", "must_run", 1)
    )
    cases.unit("w", "vre", 1, var_om_cost_per_mwh=-1, reg_max=NAN, rsv_max=0).unit(
        "w", "storage", 1
    )
    cases.demand([]).row("network_rows", network_zones="z").lines((1, 2, 5, None, 1))
    for line_no, new_capacity in ((9, None), (1, None), (1, 3)):
        cases.row("expansion_rows", line_no=line_no, new_trans_capacity=new_capacity)
    for group, limit in (("a", 1), ("a", None), ("b", None), (None, None)):
        cases.row("flow_group_rows", flow_group=group, limit_mw=limit)
    return cases, [
        (1, "expansion", 2, "new_trans_capacity", "1"),
        (1, "interface", 3, "limit_mw", "b"),
        (1, "interface", 4, "flow_group", None),
        (1, "line", 1, "profile_forward", "1"),
        (1, "thermal", 1, "heat_rate_mmbtu_per_mwh", "gas"),
        (1, "vre", 1, "reg_max", "w"),
        (1, "zone", 2, "zone_name", "2"),
    ]


@example
def availability_reserve_windows():
    cases = CaseBuilder().case(1, hours=40).demand([*[ABSENT] * 38, 200])
    cases.unit("regulation", "vre", 10, factors=[*[ABSENT] * 13, 1.5])
    cases.row("reserve_rows", sheet="requirement", reg_req_percent_demand=0.1)
    return cases.row("reserve_rows", sheet="zones", zone_no=1), [
        (
            1,
            1998,
            "requirement",
            "regulation",
            "whole",
            0,
            38,
            hour(0),
            hour(38),
            None,
            20,
        ),
        (1, 1998, "vre", "regulation", "rolling", 0, 13, hour(0), hour(13), 1.5, 15),
        (1, 1998, "vre", "regulation", "rolling", 1, 1, hour(12), hour(13), 1.5, 15),
        (1, 1998, "vre", "regulation", "whole", 0, 13, hour(0), hour(13), 1.5, 15),
    ]


@example
def schedule_coverage():
    cases = (
        CaseBuilder()
        .case(1, years=3)
        .demand([0])
        .unit("a", "thermal", 1)
        .unit("pv", "must_run", 1)
    )
    cases.feed("VoLL_1", [0, 0, 0, 0, 0]).feed("a", [1, 1, 1, 1]).feed(
        "a", [ABSENT, NAN], attempt=2
    ).feed("pv", [1])
    cases.feed("a", [1], start=0.5).feed("VoLL_1", [0] * 4, year=1999).feed(
        "a", [1] * 4, year=1999
    )
    return cases.feed("a", [None], year=2005), [
        (1, 1998, "partial", 8, 7, 1, 3, 1, hour(1)),
        (1, 1999, "complete", 8, 8, 0, 0, 0, None),
        (1, 2000, "unsolved", 8, 0, 8, 0, 4, hour(0, 2000)),
        (1, 2005, "unplanned", 0, 0, 0, 0, 0, None),
    ]


@example
def result_folder_reconciliation():
    thermal = [
        (0, "1,6"),
        (0, "50,0"),
        (1, "0,12"),
        (2, "2,"),
        (3, "0,-1"),
        (0.5, "9,0"),
        (9000, "9,0"),
        ("x", "9,0"),
    ]
    cases = CaseBuilder().result("results_1998", "thermal", "VoLL_1,gas", thermal)
    cases.result("results_1998", "demand", "z1", ["10", "10", "10"]).result(
        "copy", "flow", "1", [("x", 1)]
    )
    return cases, [
        (1, "copy", None, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, "results_1998", 1998, 3, 1, 4, 1, 1, 1, 1, 1, 3),
    ]


@example
def forced_outage_risk():
    # The hour 1 shortfall is 40 MW if both plants fail. In hour 2 it is 30 MW without gas, 0 without hydro, 50 if both fail.
    cases = (
        CaseBuilder()
        .case(1)
        .demand([40, 50], [7])
        .unit("gas", "thermal", 50)
        .unit("dam", "hydro", 40, factors=[1, 0.5])
    )
    cases.column("dam", [1, 1], "budget")
    return cases, [(1, 1998, 1, 2, 0, 0.0525, 1.65), (1, 1998, 2, 1, 7, 1, 7)]


@example
def coupled_unserved_energy():
    # In hour 2, zone 1 has a 50 MW surplus and the others are each 50 MW short. Only the battery zone can self-supply.
    cases = CaseBuilder()
    lines = [(1, 2, 100, 1, 1), (1, 3, 100, 1, 1)]
    for case_id, (line_order, battery_zone) in enumerate(
        [(1, 2), (-1, 2), (1, 3), (-1, 3)]
    ):
        cases.case(case_id).demand([0, 0], [0, 50], [0, 50]).lines(
            *lines[::line_order]
        ).unit("gas", "thermal", 50)
        cases.unit("sun", "vre", 50, battery_zone, factors=[1, 0])
        cases.unit("battery", "storage", 50, battery_zone, 50, **LOSSLESS)
    return cases, [(case_id, 1998, 100, 50, 0) for case_id in range(4)]


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == EXAMPLES[name][1]
