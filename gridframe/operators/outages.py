"""Shortage risk under random forced outages, computed from capacity outage probability tables.

The outage distribution is the convolution of one two-point distribution per unit, discretized on a MW grid. Units
whose offer is constant over the week are convolved once, and the few remaining units are convolved per hour. The grids
are fine enough that the rounding error of a loss is less than 0.5% of the offered capacity.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import flatten, pandas_udf

from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import TOLERANCE, snap_to_zero
from gridframe.keys import ZONE_HOUR_KEY, ZONE_YEAR_KEY

_GRID_POINTS_PER_FAILURE = 101


def outage_risk(offers: DataFrame, outage_rate: float = 0.05) -> DataFrame:
    """Compute yearly loss-of-load hours and expected unserved energy per zone from ``offers_with_margin``.

    Every thermal and hydro unit loses its entire offer with probability ``outage_rate``, independently in each hour.
    Storage and trade are ignored. Each task processes one zone-week at a time.
    """

    @pandas_udf("lolh double, eue_mwh double")
    def weekly_risk(margins: pd.Series, offers: pd.Series) -> pd.DataFrame:
        risks = (
            _compute_shortage_risk(margin, offer.reshape(len(margin), -1), outage_rate)
            for margin, offer in zip(margins, offers)
        )
        return pd.DataFrame(risks, columns=["lolh", "eue_mwh"])

    units_sql = "collect_list(struct(resource, offer_mw)) FILTER (WHERE kind IN ('thermal', 'hydro'))"
    unit_offers_sql = f"sort_array({units_sql}).offer_mw"
    return (
        offers.groupBy(*ZONE_HOUR_KEY, "week")
        .agg(
            *exprs(
                "max(margin_mw) AS margin_mw",
                "max(shortfall_mw) AS shortfall_mw",
                f"{unit_offers_sql} AS offers",
            )
        )
        .groupBy(*ZONE_YEAR_KEY, "week")
        .agg(
            *exprs(
                "sum(shortfall_mw) AS short",
                "sort_array(collect_list(struct(ts, margin_mw, offers))) AS hours",
            )
        )
        .withColumn("risk", weekly_risk("hours.margin_mw", flatten("hours.offers")))
        .groupBy(*ZONE_YEAR_KEY)
        .agg(
            *exprs(
                "sum(size(hours)) AS hour_count",
                f"{snap_to_zero('sum(short)')} AS base_nse_mwh",
                "round(sum(risk.lolh), 9) AS lolh",
                "round(sum(risk.eue_mwh), 7) AS eue_mwh",
            )
        )
    )


def _compute_shortage_risk(
    margins: np.ndarray, offers: np.ndarray, outage_rate: float
) -> tuple[float, float]:
    """Sum the shortage probability and expected shortfall over all hours. ``offers`` has shape (hours, units)."""
    is_constant = (offers == offers[0]).all(axis=0)
    (losses,), (probs,) = _build_outage_table(offers[:1, is_constant], outage_rate)
    tail_prob, tail_loss = (
        np.append(np.cumsum(terms[::-1])[::-1], 0) for terms in (probs, probs * losses)
    )
    hourly_losses, hourly_probs = _build_outage_table(
        offers[:, ~is_constant], outage_rate
    )
    hour_idx, grid_idx = np.nonzero(hourly_probs)
    net_margin = margins[hour_idx] - hourly_losses[hour_idx, grid_idx]
    weight = hourly_probs[hour_idx, grid_idx]
    tail_idx = np.searchsorted(losses, net_margin + TOLERANCE, "right")
    return weight @ tail_prob[tail_idx], weight @ (
        tail_loss[tail_idx] - net_margin * tail_prob[tail_idx]
    )


def _build_outage_table(
    offers: np.ndarray, outage_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return an ascending grid of losses in MW and their probabilities for each row of ``offers``."""
    num_units = offers.shape[1]
    # Bound simultaneous failures at eight standard deviations above the mean; the probability of more is negligible.
    max_failures = min(
        num_units,
        math.ceil(num_units * outage_rate + 8 * math.sqrt(num_units * outage_rate) + 8),
    )
    step = offers.sum(axis=1, keepdims=True) / max(
        _GRID_POINTS_PER_FAILURE * max_failures, 1
    )
    shifts = np.rint(
        np.divide(offers, step, out=np.zeros_like(offers), where=step > 0)
    ).astype(int)
    probs = np.zeros((len(offers), shifts.sum(axis=1).max() + 1))
    probs[:, 0] = 1
    for shift in shifts.T:
        hour_idx, grid_idx = np.nonzero(probs)
        failure_probs = outage_rate * probs[hour_idx, grid_idx]
        probs[hour_idx, grid_idx] -= failure_probs
        probs[hour_idx, grid_idx + shift[hour_idx]] += failure_probs
    return step * np.arange(probs.shape[1]), probs
