"""Power flow tracing by proportional sharing (Bialek, 1996): a zone's outflows have the same mix as its inflows.

Each hour's supply mixes are the solution of a sparse linear system. Zones are eliminated one at a time, lowest degree
first, by substituting their inflows into their downstream zones. This needs no subtraction, so it stays numerically
stable even for large loop flows fed by little supply. The elimination is vectorized over all hours of a week.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs, over
from gridframe.functions.numeric import exceeds, positive_part, total
from gridframe.keys import CASE_WEEK_KEY, HOUR_KEY, ZONE_HOUR_KEY, ZONE_YEAR_KEY
from gridframe.operators.bundles import by_week
from gridframe.operators.joins import union_by_name
from gridframe.operators.schedule import ROUTE_KEY

# Target number of elements in the mix array. Origins of a large grid are processed in batches that fit this size.
MIX_ENTRIES = 1 << 23

Weights = dict[int, np.ndarray]


def supply_origins(
    schedule: DataFrame,
    known_routes: DataFrame,
    inputs: DataFrame,
    entries: int = MIX_ENTRIES,
) -> DataFrame:
    """Compute ``supplied_mwh``, each zone's served load attributed to each ``source_zone``, per weather year.

    ``inputs`` holds demand and must-run availability. A zone is included in the scheduled hours for which it has
    demand. Only positive output and discharge count as supply, unmet demand counts as neither supplied nor served, and
    parallel lines are not netted. A zone that no supply reaches is treated as its own origin, so the origins sum to the
    served load even in unbalanced hours.
    """

    def trace_week(group_key: tuple[pa.Scalar, ...], balances: pa.Table) -> pa.Table:
        zones, sources, energy = _trace_week_origins(balances, entries)
        key_columns = {
            name: pa.repeat(value, len(zones))
            for name, value in zip(CASE_WEEK_KEY[:2], group_key)
        }
        return pa.table(
            {**key_columns, "zone_no": zones, "source_zone": sources, "mwh": energy}
        )

    return (
        _zone_balances(schedule, known_routes, inputs)
        .groupBy(*CASE_WEEK_KEY)
        .applyInArrow(
            trace_week,
            "case_id bigint, weather_year int, zone_no int, source_zone int, mwh double",
        )
        .groupBy(*ZONE_YEAR_KEY, "source_zone")
        .agg(*exprs("sum(mwh) AS supplied_mwh"))
        .filter(exceeds("supplied_mwh"))
    )


def _zone_balances(
    schedule: DataFrame, known_routes: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Sum ``mw`` per scheduled hour, zone and ``sender``. Rows whose sender is the zone itself have ``served_mw``."""
    scheduled_power = schedule.join(
        known_routes.selectExpr(*ROUTE_KEY, "kind", "zone_no", "from_zone", "to_zone"),
        ROUTE_KEY,
    ).selectExpr(
        *HOUR_KEY,
        "if(quantity = 'flow', if(mw > 0, from_zone, to_zone), zone_no) AS sender",
        "if(quantity = 'flow', if(mw > 0, to_zone, from_zone), zone_no) AS zone_no",
        f"""CASE WHEN quantity = 'flow' THEN if(from_zone <> to_zone, abs(mw), 0D)
                 WHEN quantity <> 'charge' AND kind <> 'unserved' THEN {positive_part("mw")} END AS mw""",
        f"if(kind = 'unserved', {positive_part('mw')}, 0D) AS unserved_mw",
    )
    zone_inputs = inputs.selectExpr(
        *ZONE_HOUR_KEY, "zone_no AS sender", "demand_mw", "available_mw"
    )
    return (
        by_week(
            union_by_name(scheduled_power, zone_inputs),
            "mw",
            "unserved_mw",
            "demand_mw",
            "available_mw",
        )
        .groupBy(*CASE_WEEK_KEY, "ts", "zone_no", "sender")
        .agg(
            *exprs(
                f"{total('mw')} + {positive_part('sum(available_mw)')} AS mw",
                f"max(demand_mw) - least({total('unserved_mw')}, max(demand_mw)) AS served_mw",
                "count(unserved_mw) > 0 AS scheduled",
            )
        )
        .selectExpr("*", f"max(scheduled) {over([*CASE_WEEK_KEY, 'ts'])} AS solved")
        .filter("solved AND (served_mw IS NOT NULL OR sender <> zone_no AND mw > 0)")
        .drop("scheduled", "solved")
    )


def _trace_week_origins(
    balances: pa.Table, entries: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of zone, origin zone and supplied energy for one week of ``_zone_balances``."""
    timestamps, hour_idx = np.unique(balances["ts"].to_numpy(), return_inverse=True)
    zone_numbers, (zone_idx, sender_idx) = np.unique(
        [balances["zone_no"].to_numpy(), balances["sender"].to_numpy()],
        return_inverse=True,
    )
    power = balances["mw"].to_numpy()
    is_local = zone_idx == sender_idx
    supply, served = np.full((2, len(zone_numbers), len(timestamps)), np.nan)
    supply[zone_idx[is_local], hour_idx[is_local]] = power[is_local]
    served[zone_idx[is_local], hour_idx[is_local]] = balances["served_mw"].to_numpy()[
        is_local
    ]

    is_valid_flow = ~is_local & ~np.isnan(
        served[zone_idx, hour_idx] + served[sender_idx, hour_idx]
    )
    links, link_idx = np.unique(
        zone_idx[is_valid_flow] * len(zone_numbers) + sender_idx[is_valid_flow],
        return_inverse=True,
    )
    flows = np.zeros((len(links), len(timestamps)))
    flows[link_idx, hour_idx[is_valid_flow]] = power[is_valid_flow]
    shares = _eliminate_zones(
        *_handle_unsupplied_zones(
            np.nan_to_num(supply), *np.divmod(links, len(zone_numbers)), flows
        )
    )
    zones, sources, energy = map(
        np.concatenate, zip(*_served_by_origin(shares, np.nan_to_num(served), entries))
    )
    return zone_numbers[zones], zone_numbers[sources], energy


def _handle_unsupplied_zones(
    supply: np.ndarray, receivers: np.ndarray, senders: np.ndarray, flows: np.ndarray
) -> tuple:
    """Zero a zone's inflows and give it a placeholder supply in the hours in which no supply can reach it."""
    reached = supply > 0
    while (frontier := (flows > 0) & reached[senders] & ~reached[receivers]).any():
        link_idx, hour_idx = np.nonzero(frontier)
        reached[receivers[link_idx], hour_idx] = True
    return np.where(reached, supply, 1), receivers, senders, flows * reached[receivers]


def _eliminate_zones(
    supply: np.ndarray, receivers: np.ndarray, senders: np.ndarray, flows: np.ndarray
) -> dict[int, Weights]:
    """Express each zone's mix as shares of later zones' mixes and of local supplies, in elimination order.

    The mix of zone ``z`` has the key ``z``, and its local supply has the key ``~z``.
    """
    inflows: list[Weights] = [
        {~zone: local_supply} for zone, local_supply in enumerate(supply)
    ]
    downstream: list[set[int]] = [set() for _ in supply]
    for receiver, sender, flow in zip(receivers.tolist(), senders.tolist(), flows):
        inflows[receiver][sender] = flow
        downstream[sender].add(receiver)

    def elimination_cost(zone: int) -> tuple[int, int]:
        return len(inflows[zone]) * len(downstream[zone]), zone

    queue = sorted(map(elimination_cost, range(len(supply))))
    shares = {}
    while queue:
        queued_cost, zone = heapq.heappop(queue)
        downstream[zone] = {
            receiver
            for receiver in downstream[zone]
            if receiver not in shares and receiver != zone
        }
        if elimination_cost(zone)[0] > queued_cost:
            heapq.heappush(queue, elimination_cost(zone))
            continue
        # Drop the self-loop: flow that returns to the zone already has its mix, so it does not change it.
        inflows[zone].pop(zone, None)
        total_inflow = np.maximum(sum(inflows[zone].values()), np.finfo(float).tiny)
        shares[zone] = {
            source: flow / total_inflow for source, flow in inflows[zone].items()
        }
        for receiver in downstream[zone]:
            outflow = inflows[receiver].pop(zone)
            for source, share in shares[zone].items():
                inflows[receiver][source] = (
                    inflows[receiver].get(source, 0) + outflow * share
                )
                if source >= 0:
                    downstream[source].add(receiver)
    return shares


def _served_by_origin(
    shares: dict[int, Weights], served: np.ndarray, entries: int
) -> Iterator[tuple]:
    """Back-substitute the mixes in reverse elimination order and weight them by the served load."""
    batch_size = max(1, entries // served.size)
    for batch_start in range(0, len(served), batch_size):
        mixes = np.zeros(
            (len(served), min(batch_size, len(served) - batch_start), served.shape[1])
        )
        for zone, zone_shares in reversed(shares.items()):
            for source, share in zone_shares.items():
                if source >= 0:
                    mixes[zone] += share * mixes[source]
                elif batch_start <= ~source < batch_start + batch_size:
                    mixes[zone, ~source - batch_start] += share
        energy = np.einsum("zoh,zh->zo", mixes, served)
        zones, origins = np.nonzero(energy)
        yield zones, batch_start + origins, energy[zones, origins]
