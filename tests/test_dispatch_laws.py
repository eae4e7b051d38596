"""Tests for dispatch invariants, checked by running the library's audits on the schedules it generates."""

import pytest
from gridframe.keys import CASE_YEAR_KEY, HOUR_KEY, ZONE_HOUR_KEY
from gridframe.operators import dispatch
from gridframe.plans.coupled import CoupledDispatch
from gridframe.plans.model import GridModel
from gridframe.plans.solved import SolvedStudy
from gridframe.queries.dispatch import unserved_energy_with_trade
from gridframe.workspace import materialize


@pytest.fixture(scope="module")
def model(spark, mixed_dir):
    return GridModel.from_parquet(spark, mixed_dir).with_stored_entities()


@pytest.fixture(scope="module")
def coupled(model):
    return CoupledDispatch(model)


def build_solved_study(model, values_df):
    quantity_expr = (
        "if(variable IN ('thermal', 'renewable'), 'output', variable) AS quantity"
    )
    feed_df = values_df.where("variable <> 'curtailment'").selectExpr(
        *HOUR_KEY,
        "name AS component",
        quantity_expr,
        "mw",
        "1 AS attempt",
        "timestamp(NULL) AS written_at"
    )
    return SolvedStudy(model, materialize(feed_df))


def get_zone_balances(study):
    """Return the area balance for zones that can shed load, with their rooftop surplus as `surplus_mw`."""
    shedding_units_df = study.model.units.where("kind = 'unserved'")
    balances_pdf = study.area_balance.join(
        shedding_units_df, ["case_id", "zone_no"], "left_semi"
    ).toPandas()
    return balances_pdf.assign(
        surplus_mw=(balances_pdf.must_run_mw - balances_pdf.demand_mw).clip(lower=0)
    )


def test_dispatch_follows_merit_order(model):
    dispatch_pdf = (
        model.dispatch.where("resource IS NOT NULL")
        .toPandas()
        .sort_values("merit_rank")
    )
    headroom = dispatch_pdf.offer_mw - dispatch_pdf.mw
    preceding_headroom = (
        headroom.groupby([dispatch_pdf[key] for key in ZONE_HOUR_KEY]).cumsum()
        - headroom
    )
    assert (
        (headroom >= 0).all()
        and (dispatch_pdf.mw >= 0).all()
        and preceding_headroom[dispatch_pdf.mw > 0].max() < 1e-6
    )


def test_unserved_energy_is_monotonic_in_demand(model):
    high_demand_model = GridModel(model.tables)
    high_demand_model.loads = model.loads.selectExpr(
        *ZONE_HOUR_KEY, "demand_mw + 25 AS demand_mw"
    )
    before, after = (
        dispatch.screening_totals(m.dispatch).toPandas().set_index(CASE_YEAR_KEY)
        for m in (model, high_demand_model)
    )
    nse_increase = after.nse_mwh - before.nse_mwh
    assert (nse_increase >= 0).all() and (nse_increase > 0).any()


def test_coupled_dispatch_respects_all_limits(model, coupled):
    study = build_solved_study(model, coupled.values)
    balances_pdf = get_zone_balances(study)
    assert balances_pdf.residual_mw.between(0, balances_pdf.surplus_mw + 1e-6).all()
    assert (balances_pdf.import_mw > 0).any() and (balances_pdf.storage_mw > 0).any()
    audit_pdf = study.audit_summary().toPandas()
    assert (
        not audit_pdf[["missing_values", "unmatched_values", "output_faults"]]
        .any()
        .any()
    )

    # Even zero power violates a negative rating, so skip negatively rated lines and idle storage.
    assert (
        study.flow_audit.where("excess_mw > 0")
        .join(model.limits, ["case_id", "line_name"])
        .where("least(forward_mw, reverse_mw) >= 0")
        .isEmpty()
    )
    active_storage_df = study.storage_state.where("charge_mw > 0 OR discharge_mw > 0")
    assert active_storage_df.where(
        "out_of_range OR over_power OR simultaneous"
    ).isEmpty()


def test_coupled_dispatch_trades_optimally_and_storage_never_increases_unserved_energy(
    spark, mixed_dir, coupled
):
    annual_pdf = (
        coupled.unserved_by_pass.toPandas().set_index(CASE_YEAR_KEY).sort_index()
    )
    optimal_pdf = (
        unserved_energy_with_trade(spark, mixed_dir)
        .toPandas()
        .groupby(CASE_YEAR_KEY)
        .sum(numeric_only=True)
    )
    assert annual_pdf.isolated_nse_mwh.to_numpy() == pytest.approx(
        optimal_pdf.isolated_nse_mw.to_numpy(), abs=1e-5
    )
    assert annual_pdf.traded_nse_mwh.to_numpy() == pytest.approx(
        optimal_pdf.traded_nse_mw.to_numpy(), abs=1e-5
    )
    nse_reduction = annual_pdf.traded_nse_mwh - annual_pdf.coupled_nse_mwh
    assert (nse_reduction > -1e-6).all() and (nse_reduction > 1).any()
