"""Tests for supply tracing against hand-computed values and a dense linear system solved for each hour."""

from collections import Counter

import numpy as np
import pytest

from gridframe.keys import HOUR_KEY, LINE_KEY
from gridframe.operators.tracing import supply_origins
from gridframe.plans.solved import SolvedStudy
from gridframe.queries.schedules import zone_supply_tracing
from tests.small_cases import ABSENT, CaseBuilder
from tests.tables import grouped, collect_rows


def build_grid(*zone_pairs):
    return [(from_zone, to_zone, 1000, 1, 1) for from_zone, to_zone in zone_pairs]


def reference_traced_energy(data_dir: str) -> dict[tuple, float]:
    results_by_hour = grouped(data_dir, "split_results", *HOUR_KEY)
    lines = grouped(data_dir, "expanded_lines", *LINE_KEY)
    energy = Counter()
    for hour_key, zones in grouped(data_dir, "area_balance", *HOUR_KEY).items():
        zone_index = {zone.zone_no: idx for idx, zone in enumerate(zones)}
        local_supply, served_load = np.array(
            [(max(zone.must_run_mw, 0), zone.demand_mw) for zone in zones], float
        ).T
        inflows = np.zeros((len(zones), len(zones)))
        for row in results_by_hour[hour_key]:
            if row.variable == "flow":
                (line,) = lines[hour_key[0], row.component]
                importer, exporter = (line.to_zone, line.from_zone)[
                    :: 1 if row.mw > 0 else -1
                ]
                if importer != exporter and {importer, exporter} <= zone_index.keys():
                    inflows[zone_index[importer], zone_index[exporter]] += abs(row.mw)
            elif row.zone_no in zone_index and row.kind == "unserved":
                served_load[zone_index[row.zone_no]] -= max(row.mw, 0)
            elif row.zone_no in zone_index and row.variable != "charge":
                local_supply[zone_index[row.zone_no]] += max(row.mw, 0)
        reachable = local_supply > 0
        for _ in zones:
            reachable |= inflows @ reachable > 0
        inflows[~reachable], local_supply[~reachable] = 0, 1
        shares = np.linalg.solve(
            np.diag(local_supply + inflows.sum(axis=1)) - inflows, np.diag(local_supply)
        )
        for (importer, source), share in np.ndenumerate(shares):
            energy[*hour_key[:2], zones[importer].zone_no, zones[source].zone_no] += (
                max(served_load[importer], 0) * share
            )
    return {key: mwh for key, mwh in energy.items() if mwh > 1e-6}


@pytest.mark.parametrize(
    "options", [{}, {"entries": 1}], ids=["all origins at once", "one origin at a time"]
)
def test_tracing_matches_hourly_linear_system(spark, mixed_dir, options):
    study = SolvedStudy.from_parquet(spark, mixed_dir)
    origins_df = supply_origins(
        study.values, study.routes, study.model.hours_of("load", "must_run"), **options
    )
    expected = reference_traced_energy(mixed_dir)
    assert sum(key[2] != key[3] for key in expected) > 20
    assert {row[:4]: row[4] for row in origins_df.collect()} == pytest.approx(
        expected, rel=1e-7, abs=1e-7
    )


def test_tracing_handles_loops_parallel_lines_and_unsupplied_zones(spark, tmp_path):
    cases = CaseBuilder()
    # Loop flow: zone 1 supplies a = (60 + 20 b) / 80 of its own mix and b = 50 a / 100 of zones 2 and 3, so a = 6 / 7.
    cases.case(1, hours=1).demand([35], [42], [49]).lines(
        *build_grid((1, 2), (2, 3), (1, 3))
    )
    cases.unit("gas", "thermal", 99).unit("store", "storage", 99, zone=2).feed(
        "gas", [60]
    ).feed("VoLL_3", [14])
    cases.feed("store", [50], "discharge").feed("store", [7], "charge")
    cases.feed("1", [50], "flow").feed("2", [55], "flow").feed("3", [-20], "flow")
    # Flows on parallel lines that net to zero still mix the zones' supply. The second hour has no schedule.
    cases.case(2, hours=2).demand([30, 9], [30, 9]).lines(*build_grid((1, 2), (1, 2)))
    cases.unit("gas", "thermal", 99).unit(
        "Customer_PV", "must_run", 30, zone=2, factors=[1, 1]
    )
    cases.feed("gas", [30]).feed("1", [30], "flow").feed("2", [-30], "flow")
    # No supply reaches zones 1 and 2, and zone 4 is excluded because it has no demand data.
    cases.case(3, hours=1).demand([5], [6], [8], [ABSENT]).lines(
        *build_grid((1, 2), (2, 3), (4, 3))
    )
    cases.unit("gas", "thermal", 99, zone=3).unit("pump", "hydro", 99).feed(
        "gas", [3]
    ).feed("pump", [-4])
    cases.feed("1", [9], "flow").feed("2", [1], "flow").feed("3", [50], "flow")
    # Near-zero generation is the only source of a very large loop flow.
    cases.case(4, hours=1).demand([1], [2]).lines(*build_grid((1, 2), (2, 1))).unit(
        "gas", "thermal", 99
    )
    cases.feed("gas", [1e-12]).feed("1", [1e6], "flow").feed("2", [1e6], "flow")
    origins_df = zone_supply_tracing(spark, cases.write(tmp_path))
    assert collect_rows(
        origins_df, "case_id", "zone_no", "source_zone", "supplied_mwh"
    ) == [
        *[
            (1, 1, 1, 30),
            (1, 1, 2, 5),
            (1, 2, 1, 18),
            (1, 2, 2, 24),
            (1, 3, 1, 15),
            (1, 3, 2, 20),
        ],
        *[(2, 1, 1, 20), (2, 1, 2, 10), (2, 2, 1, 10), (2, 2, 2, 20)],
        *[(3, 1, 1, 5), (3, 2, 2, 6), (3, 3, 2, 2), (3, 3, 3, 6)],
        *[(4, 1, 1, 1), (4, 2, 1, 2)],
    ]
