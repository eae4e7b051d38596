"""Tests for storage, ranking, quantile sketches and bootstrapping against plain Python and exact distributions."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from gridframe.operators import quality
from gridframe.operators.sequences import rank_descending
from gridframe.queries import adequacy, dispatch, results, series
from gridframe.queries.statements import get_statement
from gridframe.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.tables import create_df, grouped, hour, collect_rows, write_tables


def assert_is_quantile(estimate, values, probability, tolerance):
    values = np.array(values)
    assert np.abs(values - estimate).min() <= 1e-9
    assert (values < estimate - 1e-9).mean() <= probability + tolerance
    assert (values <= estimate + 1e-9).mean() >= probability - tolerance


def test_storage_matches_hourly_simulation(spark, mixed_dir):
    margins_by_zone_year = grouped(
        mixed_dir, "zonal_supply_margin", "case_id", "weather_year", "zone_no"
    )
    units_by_zone = grouped(mixed_dir, "storage_units", "case_id", "zone_no")
    rows = dispatch.unserved_energy_with_storage(spark, mixed_dir).collect()
    assert len(rows) == len(margins_by_zone_year) and any(
        row.discharged_mwh > 0 for row in rows
    )
    for row in rows:
        units = sorted(
            units_by_zone[row.case_id, row.zone_no], key=lambda unit: unit.resource
        )
        units = [
            u
            for u in units
            if all(
                (value or 0) > 0
                for value in (u.capacity_mw, u.energy_mwh, u.eff_in, u.eff_out)
            )
        ]
        levels = defaultdict(float)
        total_shortfall = 0
        charged = 0
        discharged = 0
        for record in sorted(
            margins_by_zone_year[row[:3]], key=lambda margin: margin.ts
        ):
            surplus = max(record.margin_mw, 0)
            shortfall = record.shortfall_mw
            total_shortfall += shortfall
            for unit in units:
                charge = min(
                    surplus,
                    unit.capacity_mw,
                    (unit.energy_mwh - levels[unit.resource]) / unit.eff_in,
                )
                discharge = min(
                    shortfall, unit.capacity_mw, levels[unit.resource] * unit.eff_out
                )
                levels[unit.resource] += charge * unit.eff_in - discharge / unit.eff_out
                surplus = surplus - charge
                shortfall = shortfall - discharge
                charged = charged + charge
                discharged = discharged + discharge
        assert row[3:] == pytest.approx(
            (
                total_shortfall,
                charged,
                discharged,
                total_shortfall - discharged,
                sum(levels.values()),
            ),
            abs=1e-6,
        )


def test_firm_capacity_reduces_unserved_energy_to_allowed_level(spark, mixed_dir):
    margins_by_zone = grouped(mixed_dir, "zonal_supply_margin", "case_id", "zone_no")
    for row in adequacy.firm_capacity_need(spark, mixed_dir).collect():
        unserved_mwh = sum(
            max(record.shortfall_mw - row.firm_mw, 0)
            for record in margins_by_zone[row[:2]]
        )
        assert unserved_mwh == pytest.approx(
            min(row.allowed_mwh, row.nse_mwh), abs=1e-6
        )


def test_full_years_are_contiguous_and_2020_has_8760_hours(spark, tmp_path):
    boundary_rows = [
        start + step
        for start in np.cumsum([0, 8760, 8784, 8760, 8760, 8760, 8760, 8760]).tolist()
        for step in (0, 1)
    ]
    cell = {"case_id": 1, "sheet": "demand", "series": "Demand_MW_z1", "col_idx": 1}
    tables = {
        "study_cases": [
            {"case_id": 1, "first_year": 2015, "last_year": 2021, "carry_rows": True}
        ],
        "network_rows": [{"case_id": 1, "row_idx": 1, "network_zones": "z1"}],
        "series_cells": [
            {**cell, "row_idx": row_idx, "cell_value": row_idx}
            for row_idx in boundary_rows
        ],
    }
    timestamps = [
        hour(offset, year)
        for year in range(2015, 2022)
        for offset in (0, 8783 if year == 2016 else 8759)
    ]
    assert collect_rows(
        series.zonal_loads(spark, write_tables(tmp_path, tables)), "ts", "demand_mw"
    ) == list(zip(timestamps, boundary_rows[1:]))


def test_rank_descending_matches_python_sort(spark):
    values = (
        np.random.default_rng(1)
        .choice([-1e9, -3.5, -1e-9, 0.0, 1e-9, *np.linspace(0.5, 900, 400)], 3000)
        .tolist()
    )
    rows = [(number % 3, number, value) for number, value in enumerate(values)]
    ranked_df = rank_descending(
        create_df(spark, "part int, number int, value double", rows),
        ["part"],
        "value",
        "number",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[2], row[1]))
    expected = [
        (row[0], index % 1000 + 1, row[1], 1000)
        for index, row in enumerate(sorted_rows)
    ]
    assert collect_rows(ranked_df, "part", "place", "number", "group_size") == expected


@pytest.mark.parametrize("block_rows", [1, 3])
def test_series_profile_is_independent_of_block_size(spark, mixed_dir, block_rows):
    profile_df = quality.profile_series(
        read_table(spark, mixed_dir, "series_cells"), block_rows
    )
    assert_same_rows(
        profile_df.toArrow(),
        run_sql(mixed_dir, get_statement("series_quality_profile")),
    )


def test_residual_load_quantiles(spark, sample_dir):
    loads_by_case = grouped(sample_dir, "residual_load_duration", "case_id")
    rows = adequacy.residual_load_quantiles(spark, sample_dir).collect()
    assert len(rows) == 7 * len(loads_by_case)
    for row in rows:
        values = [record.residual_mw for record in loads_by_case[row[:1]]]
        assert row.hour_count == len(values)
        assert_is_quantile(row.residual_mw, values, row.percent_level / 100, 0.005)


def test_capacity_factor_quantiles(spark, mixed_dir):
    units = grouped(mixed_dir, "unit_registry", "case_id", "resource")
    cf_by_group = defaultdict(list)
    for unit_key, records in grouped(
        mixed_dir, "available_power", "case_id", "resource"
    ).items():
        for record in records:
            if record.cf is not None:
                cf_by_group[
                    record.kind,
                    units[unit_key][0].prime_mover or "unknown",
                    record.ts.hour,
                ].append(record.cf)
    rows = adequacy.capacity_factor_quantiles(spark, mixed_dir).collect()
    assert len(rows) == len(cf_by_group)
    for row in rows:
        assert (row.value_count, row.mean_cf) == pytest.approx(
            (len(cf_by_group[row[:3]]), np.mean(cf_by_group[row[:3]]))
        )
        for estimate, probability in zip(row[5:], (0.1, 0.5, 0.9)):
            assert_is_quantile(estimate, cf_by_group[row[:3]], probability, 0.01)


def test_bootstrap_bounds_match_exact_resampling_distribution(spark, sample_dir):
    reports_by_run = grouped(sample_dir, "unserved_energy_report", "run_id")
    intervals_df = results.unserved_energy_confidence(spark, sample_dir)
    assert collect_rows(intervals_df) == collect_rows(
        results.unserved_energy_confidence(spark, sample_dir)
    )
    for row in intervals_df.collect():
        annual_nse = [
            r.nse_mwh
            for r in reports_by_run[row[:1]]
            if r.folder in (f"results{r.weather_year}", f"results_{r.weather_year}")
        ]
        assert (row.year_count, row.eue_mwh) == pytest.approx(
            (len(annual_nse), np.mean(annual_nse))
        )
        assert row.std_error_mwh == pytest.approx(
            np.std(annual_nse) / math.sqrt(len(annual_nse))
        )
        assert (
            min(annual_nse) - 1e-6
            <= row.low_mwh
            <= row.high_mwh
            <= max(annual_nse) + 1e-6
        )
        if len(annual_nse) <= 6:
            means = np.array(list(product(annual_nse, repeat=len(annual_nse)))).mean(
                axis=1
            )
            assert_is_quantile(row.low_mwh, means, 0.05, 0.03)
            assert_is_quantile(row.high_mwh, means, 0.95, 0.03)
