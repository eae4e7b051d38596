"""Synthetic, deliberately corrupted input tables in which only the keys are guaranteed to be valid.

They contain NaN and infinity, negative ratings, gaps in row numbers, name collisions, empty calendars, timestamps that
are not on the hour, orphan rows for nonexistent cases, and truncated, ragged or incorrectly quoted CSV text.
"""

import math
import random
from collections import defaultdict

from gridframe.sources import layout
from gridframe.sources.tables import SCHEMAS
from tests import example_case
from tests.tables import delivery_time, hour

FIRST_ID = 900_000

_NAMES = [
    "VoLL_1",
    "VoLL_2",
    "old_VoLL",
    "voll_1",
    "Customer_PV_a",
    'a,"b"',
    "Ærø",
    "unit",
    "Unit",
    "unit ",
    "1",
]
_NAMES += ["𝒜", "ｚ", *(f"plant_{i}" for i in range(14))]
_FUELS = ["Gas", "gas", "Oil", "Peat"]
_BAD_CELLS = [
    "",
    '""',
    " ",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "0x10",
    " 2.0 ",
    "+.5e1",
    "3000000000",
]
_BAD_CELLS += ['"7"', '"1,5"', "1.5", '"open']


def tables(seed: int, case_count: int = 40) -> dict[str, list[dict]]:
    """Generate all input tables, with ``case_count`` loaded cases and the same number of raw cases."""
    rng, rows = _FuzzRandom(seed), defaultdict(list)
    for case_id in range(FIRST_ID, FIRST_ID + case_count):
        for table_name, case_rows in _generate_loaded_case(rng, case_id).items():
            rows[table_name] += [{"case_id": case_id, **row} for row in case_rows]
        for table_name, case_rows in _generate_raw_case(
            rng, case_id + case_count
        ).items():
            rows[table_name] += case_rows
    for run_id in range(FIRST_ID, FIRST_ID + case_count // 4):
        rows["result_files"] += _generate_result_files(rng, run_id)
    for table_rows in rows.values():
        rng.shuffle(table_rows)
    return rows


class _FuzzRandom(random.Random):
    def one_in(self, odds: int) -> bool:
        return self.randrange(odds) == 0

    def or_null(self, *values):
        return None if self.one_in(12) else self.choice(values)

    def number(self, scale: float) -> float | None:
        """Return a binary fraction of ``scale``, so sums are exact and ties are frequent, or occasionally an edge case."""
        if self.one_in(8):
            return self.choice(
                [None, math.nan, math.inf, -math.inf, -scale / 4, 0.0, scale * 2.0]
            )
        return self.randint(1, 8) * scale / 8

    def numbered(self, count: int, make_row) -> list[dict]:
        return [
            {"row_idx": row_idx, **make_row(row_idx)}
            for row_idx in range(1, count + 1)
            if not self.one_in(15)
        ]


def _generate_loaded_case(rng: _FuzzRandom, case_id: int) -> dict[str, list[dict]]:
    zone_count = rng.randint(0, 5)
    line_count = rng.randint(0, 7)
    year = rng.choice([1999, 2000, 2019])
    zones = [*range(1, zone_count + 1)] * 4 + [9]
    lines = [*range(1, line_count + 2)]
    settings = {
        "case_name": "hostile",
        "base_case_id": rng.or_null(case_id, case_id - 1, FIRST_ID, 5),
        "first_year": year,
        "last_year": year + rng.choice([-1, 0, 1, 1, 1, 2, 2, 2]),
        "hours_per_year": rng.choice([None, 0, -3, 1, 9, 9, 13, 24, 37]),
        "carry_rows": not rng.one_in(3),
        "has_expansion": rng.or_null(True, False),
        "thermal_header": rng.or_null(
            [layout.PLAIN_HEAT_RATE],
            [None],
            [layout.PLAIN_HEAT_RATE, layout.SECOND_FUEL_SEGMENT],
        ),
    }

    def make_resource_row(kind: str) -> dict:
        numeric_fields = {
            name: rng.number(1)
            for name, dtype in SCHEMAS["resource_rows"].items()
            if dtype == "double"
        }
        time_fields = {"up_time": rng.number(4), "down_time": rng.number(4)}
        id_fields = {
            "resource": rng.or_null(*_NAMES),
            "zone_no": rng.or_null(*zones),
            "fuel": rng.or_null(*_FUELS),
        }
        return {"kind": kind, **id_fields, **numeric_fields, **time_fields}

    def make_network_row(row_idx: int) -> dict:
        return {
            "zone_name": rng.or_null("North", "north", "South", "East", "West", ""),
            "network_zones": rng.or_null("z") if row_idx <= zone_count else None,
            "network_lines": (
                rng.or_null(row_idx, row_idx, row_idx, 1)
                if row_idx <= line_count
                else None
            ),
            "start_zone": rng.or_null(*zones),
            "end_zone": rng.or_null(*zones),
            "line_max_flow_mw": rng.number(32),
            "profile_forward": rng.number(1),
            "profile_reverse": rng.number(1),
        }

    def make_capacity_row(_: int) -> dict:
        return {
            "resource": rng.or_null(*_NAMES),
            "endcap": rng.number(64),
            "endenergycap": rng.number(128),
        }

    def make_flow_group_row(_: int) -> dict:
        direction = rng.or_null("forward", "forward", "reverse", "Forward")
        line_fields = {"line_no": rng.or_null(*lines), "direction": direction}
        return {
            "flow_group": rng.or_null("A", "a"),
            **line_fields,
            "limit_mw": rng.number(32),
        }

    def make_reserve_row(sheet: str) -> dict:
        return {
            "sheet": sheet,
            "reg_req_percent_demand": rng.number(2),
            "zone_no": rng.or_null(*zones),
        }

    def make_mapping_row(sheet: str) -> dict:
        value = rng.or_null("CC", "cc", "CT ", "WT", "BATTERY", "unknown")
        return {
            "sheet": sheet,
            "map_key": rng.or_null(*_NAMES, *_FUELS),
            "map_value": value,
        }

    def make_grouped_rows(make_row, groups, max_rows: int) -> list[dict]:
        return [
            row
            for group in groups
            for row in rng.numbered(
                rng.randint(max_rows // 3, max_rows), lambda _: make_row(group)
            )
        ]

    resources = make_grouped_rows(
        make_resource_row,
        ["thermal", "vre", "must_run", "hydro", "storage", "Thermal", "unserved"],
        5,
    )
    return {
        "study_cases": [] if rng.one_in(12) else [settings],
        "resource_rows": resources,
        "capacity_rows": rng.numbered(70, make_capacity_row),
        "network_rows": rng.numbered(max(zone_count, line_count), make_network_row),
        "expansion_rows": rng.numbered(
            4,
            lambda _: {
                "line_no": rng.or_null(*lines),
                "new_trans_capacity": rng.number(8),
            },
        ),
        "flow_group_rows": rng.numbered(6, make_flow_group_row),
        "reserve_rows": make_grouped_rows(
            make_reserve_row, ["requirement", "zones", "other"], 3
        ),
        "mapping_rows": make_grouped_rows(
            make_mapping_row, ["mover", "fuel", "storage", "renewable", "fuels"], 40
        ),
        "series_cells": _generate_series_cells(rng, zone_count),
        "schedule_feed": _generate_feed(rng, year, resources, lines),
    }


def _generate_series_cells(rng: _FuzzRandom, zone_count: int) -> list[dict]:
    sheets = {
        "demand": (
            [
                "Voll",
                "Time_Index",
                *(f"Demand_MW_z{zone + 1}" for zone in range(zone_count)),
                "demand_mw_z1",
            ],
            128,
        ),
        "fuels": (["Time_Index", *_FUELS[:3]], 8),
        "variability": (["Time_Index", *_NAMES], rng.choice([1, 1, 0.125])),
        "budget": (["Time_Index", *_NAMES], 1),
    }
    cells = []
    for sheet, (names, scale) in sheets.items():
        for col_idx, name in enumerate(
            (name for name in names if not rng.one_in(10)), start=1
        ):
            is_clean = rng.one_in(2) or name == "Voll"
            value = scale
            for row_idx in range(1, rng.choice([17, 33, 65]) + 1):
                if not rng.one_in(3):
                    value = (
                        rng.randint(1, 8) * scale / 8 if is_clean else rng.number(scale)
                    )
                if is_clean or not rng.one_in(15):
                    cells.append(
                        {
                            "sheet": sheet,
                            "series": name,
                            "col_idx": col_idx,
                            "row_idx": row_idx,
                            "cell_value": value,
                        }
                    )
    return cells


def _generate_feed(
    rng: _FuzzRandom, year: int, resources: list[dict], lines: list[int]
) -> list[dict]:
    series_keys = {(str(line), "flow") for line in lines} | {
        ("VoLL_1", "output"),
        ("VoLL_3", "output"),
        ("unit", "Output"),
    }
    for row in resources:
        quantities = ["charge", "discharge"] if row["kind"] == "storage" else ["output"]
        series_keys |= {
            (row["resource"] or "ghost", quantity) for quantity in quantities
        }
    rows = []
    for weather_year in (year, year + 1):
        hour_offsets = [
            offset
            for offset in [-1, *range(10), 4.5, 23, 24]
            if offset in range(10) or rng.one_in(3)
        ]
        for (component, quantity), offset in (
            (series_key, offset)
            for series_key in sorted(series_keys)
            for offset in hour_offsets
        ):
            if offset == 4.5 and any(
                row["resource"] == component and row["kind"] == "thermal"
                for row in resources
            ):
                continue
            key = {
                "weather_year": weather_year,
                "ts": hour(offset, weather_year),
                "component": component,
                "quantity": quantity,
            }
            for attempt in rng.choice([[], *[[1]] * 8, [1, 2], [2, 3]]):
                mw = (
                    rng.choice([0.0, 2**-30, -(2**-30)])
                    if rng.one_in(3)
                    else rng.number(64)
                )
                row = {
                    **key,
                    "mw": mw,
                    "attempt": attempt,
                    "written_at": delivery_time(rng.randrange(50_000)),
                }
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def _corrupt_text(rng: _FuzzRandom, text: str) -> str:
    lines = [line.split(",") for line in text.splitlines()]
    for _ in range(rng.randint(0, 3)):
        line = rng.choice(lines)
        match rng.randrange(6):
            case 0 | 1:
                line[rng.randrange(len(line))] = rng.choice(_BAD_CELLS)
            case 2:
                del line[rng.randint(1, len(line)) :]
            case 3:
                lines[0].append(rng.choice([*lines[0], ""]))
                line.append("x")
            case 4:
                lines.insert(
                    rng.randint(1, len(lines)),
                    rng.choice([list(line), [""] * len(line)]),
                )
            case 5:
                lines.insert(rng.randint(0, len(lines)), [""])
    line_ending = rng.choice(["\n", "\r\n"])
    text = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + "".join(
        ",".join(line) + line_ending for line in lines
    )
    return rng.choice([text] * 6 + ["", line_ending, text[: rng.randrange(len(text))]])


def _generate_raw_case(rng: _FuzzRandom, case_id: int) -> dict[str, list[dict]]:
    files = example_case.case_with_rename(
        "oil_s", rng.choice(["oil_s", '"oil, ""S"""', "Ærø_VoLL"])
    )
    fault_odds = rng.choice([3, 15, 60])
    files = {
        path: text for path, text in files.items() if not rng.one_in(fault_odds * 4)
    }
    files = {
        path: _corrupt_text(rng, text) if rng.one_in(fault_odds) else text
        for path, text in files.items()
    }
    files = {"backup/oprsv_zones.csv": "Zone\nx\n", **({} if rng.one_in(20) else files)}
    rows = example_case.build_raw_tables(
        {case_id: files},
        last_year=rng.choice([1997, 1998, 1999, 1999]),
        hours_per_year=2,
        carry_rows=rng.one_in(2),
    )
    for row in list(rows["case_files"]):
        if rng.one_in(3 if row["file_path"] == layout.CAPACITY_PATH else 30):
            text = _corrupt_text(
                rng, example_case.CASE_TEXTS.get(row["file_path"], "x\n")
            )
            revised_fields = {
                "revision": rng.choice([0, 2]),
                "csv_text": text,
                "written_at": delivery_time(rng.randrange(50_000)),
            }
            rows["case_files"] += [row, {**row, **revised_fields}]
    return {**rows, "study_cases": []} if rng.one_in(12) else rows


def _generate_result_files(rng: _FuzzRandom, run_id: int) -> list[dict]:
    rows = []
    folders = [
        "results_1998",
        "results1998",
        "results_1999",
        "results_20001",
        "copy",
        "results_2001_rerun",
    ]
    for folder in rng.sample(folders, 4):
        for file_name in [*layout.RESULT_FILES.values(), "job.out"]:
            timestamps = [
                hour(offset + 20).isoformat(rng.choice("T "))
                for offset in rng.choices([*range(9), 3.5], k=12)
            ]
            timestamps[0] = rng.choice(
                [
                    timestamps[0] + ".250",
                    "1998-02-30T00:00:00",
                    "1998-01-01",
                    "1998-01-01T24:00:00",
                ]
            )
            body = "".join(
                f"{ts},{rng.choice([0, 4, -1])},7,{rng.choice([0, 2, 1e-9])},5\n"
                for ts in timestamps
            )
            text = (
                rng.choice(["DateTime", "VoLL_time"])
                + ',VoLL_1,gas,"old, VoLL",voll_3\n'
                + body
            )
            text = (
                _corrupt_text(rng, text)
                if rng.one_in(3 if "thermal" in file_name else 12)
                else text
            )
            row = {
                "run_id": run_id,
                "folder": folder,
                "file_name": file_name,
                "csv_text": text,
            }
            rows += [
                {**row, "written_at": delivery_time(rng.randrange(50_000))}
            ] * rng.choice([0, *[1] * 12, 2, 2])
    return rows
