"""Test outage risk against a brute-force enumeration of all unit outage states."""

import math
from itertools import product

import numpy as np

from gridframe.operators.outages import outage_risk
from tests.tables import create_df, hour, collect_rows

OFFERS_SCHEMA = """case_id bigint, weather_year int, ts timestamp_ntz, zone_no int, week bigint, resource string, kind string,
            offer_mw double, margin_mw double, shortfall_mw double"""


def offer_rows(zone, offers, margins):
    return [
        (
            1,
            1998,
            hour(hour_no),
            zone,
            hour_no // 7,
            str(unit),
            "thermal",
            mw,
            margin,
            max(-margin, 0),
        )
        for hour_no, (unit_offers, margin) in enumerate(
            zip(offers.tolist(), margins.tolist())
        )
        for unit, mw in enumerate(unit_offers)
    ]


def brute_force_shortage_risk(offers, margins, outage_rate):
    states = np.array(list(product([0, 1], repeat=offers.shape[1])))
    probabilities = np.where(states, outage_rate, 1 - outage_rate).prod(axis=1)
    shortages = offers @ states.T - margins[:, None]
    return np.array(
        [
            ((shortages > 1e-6) @ probabilities).sum(),
            (np.maximum(shortages, 0) @ probabilities).sum(),
        ]
    )


def test_risk_is_bounded_by_brute_force_with_perturbed_margins(spark):
    rng, zones = np.random.default_rng(0), {}
    for zone in range(30):
        offers = np.tile(rng.lognormal(3, 1.5, 1 + zone % 10), (20, 1))
        offers[:, : zone % 4] *= rng.random(offers[:, : zone % 4].shape).round(1)
        zones[zone] = offers, offers.sum(axis=1) * rng.uniform(-0.1, 0.7, 20)
    offers_df = create_df(
        spark,
        OFFERS_SCHEMA,
        [row for zone, inputs in zones.items() for row in offer_rows(zone, *inputs)],
    )
    risks = collect_rows(outage_risk(offers_df, 0.08), "zone_no", "lolh", "eue_mwh")
    assert len(risks) == len(zones)
    for zone, *risk in risks:
        offers, margins = zones[zone]
        low, high = (
            brute_force_shortage_risk(
                offers, margins + shift * offers.sum(axis=1), 0.08
            )
            for shift in (0.005, -0.005)
        )
        assert (low - 1e-6 <= risk).all() and (risk <= high + 1e-6).all()


def test_outages_of_many_identical_units_follow_binomial_distribution(spark):
    offers_df = create_df(
        spark, OFFERS_SCHEMA, offer_rows(1, np.full((1, 400), 10.0), np.array([255.0]))
    )
    tail_probability = sum(
        math.comb(400, failed) * 0.05**failed * 0.95 ** (400 - failed)
        for failed in range(26, 401)
    )
    assert collect_rows(outage_risk(offers_df), "lolh") == [
        (round(tail_probability, 9),)
    ]
