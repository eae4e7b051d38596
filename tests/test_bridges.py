"""Tests for critical lines: a hand-computed case, brute-force line and zone removal, and a grid too deep for recursion."""

import random

from gridframe.operators.bridges import find_bridges
from gridframe.queries.network import critical_lines
from gridframe.queries.statements import get_statement
from tests.comparison import assert_same_rows, run_sql
from tests.small_cases import ABSENT, CaseBuilder
from tests.tables import collect_rows


def test_critical_lines_with_ring_parallel_lines_and_spur(spark, tmp_path):
    ring = [(1, 2), (2, 3), (3, 1)]
    spur = [(4, 3), (4, 5), (5, 4), (5, 6)]
    other_island = [(8, 7)]
    unusable = [(1, 6, 0, 1, 1), (6, 6, 9, 1, 1), (6, 99, 9, 1, 1)]
    cases = (
        CaseBuilder()
        .case(1, hours=1, years=2)
        .demand(*[[9, 9]] * 3, [1, 2], [4, ABSENT], [5, 30], [9, 9], [0, 3])
    )
    cases.lines(
        *((*endpoints, 9, 1, 0) for endpoints in ring + spur + other_island), *unusable
    )
    cases.unit("gas", "thermal", 20, zone=4)
    assert [
        row[1:] for row in collect_rows(critical_lines(spark, cases.write(tmp_path)))
    ] == [
        *((name, 1, False, 1, 3, 0, 0) for name in "123"),
        ("4", 1, True, 4, 1, 3, 12),
        *((name, 1, False, 5, 2, 0, 0) for name in "56"),
        ("7", 1, True, 7, 1, 1, 35),
        ("8", 7, True, 8, 1, 1, 3),
    ]


def test_random_grids_match_brute_force_line_and_zone_removal(spark, tmp_path):
    rng, cases = random.Random(6), CaseBuilder()
    for case_id in range(60):
        zones = range(1, rng.randint(2, 12) + 1)
        cases.case(case_id, hours=200).demand(
            *([rng.uniform(-9, 9) for _ in range(200)] for _ in zones)
        )
        cases.lines(
            *(
                (*rng.choices(zones, k=2), 5, 1, 1)
                for _ in range(len(zones) + rng.randint(-1, 5))
            )
        )
    data_dir = cases.write(tmp_path)
    assert_same_rows(
        critical_lines(spark, data_dir).toArrow(),
        run_sql(data_dir, get_statement("critical_lines")),
    )


def test_every_line_in_long_chain_disconnects_downstream_zones(spark):
    endpoint_exprs = ["int(id) AS from_zone", "int(id + 1) AS to_zone"]
    chain_df = spark.range(1, 20_000).selectExpr(
        "1L AS case_id", "string(id) AS line_name", *endpoint_exprs
    )
    assert (
        find_bridges(chain_df)
        .filter("is_bridge AND cut_zones = 20000 - line_no")
        .count()
        == 19_999
    )
