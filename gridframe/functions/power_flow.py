"""Max-flow kernel for the trade operators: lossless power transport over one case's lines in one hour."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

# Amounts below this many MW are rounding error and cannot form an augmenting path.
_FLOW_TOLERANCE_MW = 1e-9

# Sentinel search id for zones that cannot reach unmet demand, so that every later search treats them as visited.
_UNREACHABLE = np.iinfo(np.int64).max


class Grid:
    """A flow network of zones connected by lines. Line i has forward arc 2i and reverse arc 2i + 1.

    ``packed_lines`` holds four numbers per line: start zone, end zone, forward limit and reverse limit.
    """

    def __init__(self, packed_lines: np.ndarray):
        self._limits: list[float] = []
        self._arcs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for start, end, forward_mw, reverse_mw in packed_lines.reshape(-1, 4).tolist():
            self._arcs[int(start)].append((len(self._limits), int(end)))
            self._arcs[int(end)].append((len(self._limits) + 1, int(start)))
            self._limits += (forward_mw, reverse_mw)

    def serve(
        self,
        demand: dict[int, float],
        offers: Iterable[tuple[int, float]],
        low_priority_zones: Collection[int] = (),
    ) -> tuple[list[float], list[float]]:
        """Dispatch (zone, MW) offers in order, accepting as much of each as can be routed to a zone in ``demand``.

        Returns the MW accepted from each offer and the flow on each line. Earlier deliveries may be rerouted but are
        never reduced, so the total is a maximum flow. Transport has no cost, so offers sorted by cost give the minimum
        cost. If demand remains unmet, the imports of ``low_priority_zones`` are redirected to the other zones, which
        changes neither the total nor the cost.
        """
        demand = {zone: mw for zone, mw in demand.items() if mw > _FLOW_TOLERANCE_MW}
        residual = list(self._limits)
        accepted = self._send(offers, demand, residual)
        if low_priority_zones and (
            priority_demand := {
                zone: mw
                for zone, mw in demand.items()
                if zone not in low_priority_zones
            }
        ):
            imports = [
                (
                    zone,
                    sum(
                        residual[arc] - self._limits[arc] for arc, _ in self._arcs[zone]
                    ),
                )
                for zone in low_priority_zones
            ]
            self._send(sorted(imports), priority_demand, residual)
        return accepted, [
            limit - remaining
            for limit, remaining in zip(self._limits[::2], residual[::2])
        ]

    def _send(
        self,
        offers: Iterable[tuple[int, float]],
        demand: dict[int, float],
        residual: list[float],
    ) -> list[float]:
        """Return the MW delivered from each offer, updating ``demand`` and the ``residual`` capacities in place."""
        pruned, accepted = set(), []
        for origin, offer in offers:
            sent = 0.0
            while demand and offer - sent > _FLOW_TOLERANCE_MW and origin not in pruned:
                if origin in demand:
                    target = origin
                    amount = min(offer - sent, demand[origin])
                else:
                    target, path = self._nearest(origin, demand, residual, pruned)
                    if target is None:
                        break
                    amount = min(
                        offer - sent, demand[target], *[residual[arc] for arc in path]
                    )
                    for arc in path:
                        residual[arc] -= amount
                        residual[arc ^ 1] += amount
                sent += amount
                demand[target] -= amount
                if demand[target] <= _FLOW_TOLERANCE_MW:
                    del demand[target]
            accepted.append(sent)
        return accepted

    def _nearest(
        self,
        origin: int,
        demand: dict[int, float],
        residual: list[float],
        pruned: set[int],
    ) -> tuple[int | None, list[int]]:
        """Find the nearest zone with unmet demand by breadth-first search, and return it with the arcs leading to it.

        If there is none, the visited zones can never reach one later either, so they are added to ``pruned``.
        """
        predecessors, queue = {origin: None}, [origin]
        for zone in queue:
            for arc, neighbour in self._arcs[zone]:
                if (
                    residual[arc] <= _FLOW_TOLERANCE_MW
                    or neighbour in predecessors
                    or neighbour in pruned
                ):
                    continue
                predecessors[neighbour] = step = (arc, zone)
                if neighbour in demand:
                    path = []
                    while step:
                        path.append(step[0])
                        step = predecessors[step[1]]
                    return neighbour, path
                queue.append(neighbour)
        pruned.update(queue)
        return None, []


class GridHours(NamedTuple):
    """A batch of hours for one grid, with zones numbered from 0.

    ``ends`` and ``limits`` have one row per line: start and end zone, and forward and reverse limit. ``yielding`` is a
    mask of the low-priority zones. The other arrays have one row per hour: ``need`` holds each zone's demand, and
    ``origins`` and ``offered`` hold each offer's zone and MW, in dispatch order.
    """

    ends: np.ndarray
    limits: np.ndarray
    yielding: np.ndarray
    need: np.ndarray
    origins: np.ndarray
    offered: np.ndarray


def compute_hourly_flows(grids: Sequence[GridHours]) -> list[np.ndarray]:
    """Compute each grid's ``Grid.serve`` flows by hour and line, vectorizing each augmentation across all hours."""
    grid_arrays, zone_count = [], 0
    for ends, limits, is_low_priority, demand, origins, offered in grids:
        num_hours, num_zones = demand.shape
        zone_offsets = np.arange(
            zone_count, zone_count := zone_count + demand.size, num_zones
        )[:, None]
        repeated = (
            limits[None].repeat(num_hours, axis=0),
            is_low_priority[None].repeat(num_hours, axis=0),
        )
        grid_arrays.append(
            (
                zone_offsets.repeat(num_zones),
                zone_offsets + ends.ravel(),
                *repeated,
                demand,
                zone_offsets + origins,
                offered,
            )
        )
    hour_by_zone, tails, limits, is_low_priority, demand, origins, offered = (
        np.concatenate(arrays, axis=None) for arrays in zip(*grid_arrays)
    )
    flows = _BatchedFlowNetwork(hour_by_zone, tails, limits).serve(
        demand, origins, offered, is_low_priority
    )
    shapes = [(len(grid.need), len(grid.ends)) for grid in grids]
    flows_by_grid = np.split(
        flows, np.cumsum([num_hours * num_lines for num_hours, num_lines in shapes])
    )
    return [
        grid_flows.reshape(shape) for grid_flows, shape in zip(flows_by_grid, shapes)
    ]


class _BatchedFlowNetwork:
    """A flow network with one disjoint subgraph per hour. Each hour is identified by the index of its first zone."""

    def __init__(self, hour_by_zone: np.ndarray, tails: np.ndarray, limits: np.ndarray):
        self._hour_of = hour_by_zone
        self._limits = limits
        self._room = limits.copy()
        self._tails = tails
        self._heads = tails[np.arange(len(tails)) ^ 1]
        self._arcs = tails.argsort(kind="stable")
        self._degrees = np.bincount(tails, minlength=len(hour_by_zone))
        self._arcs_end = self._degrees.cumsum()
        self._came_by, self._seen_by, self._targets = np.zeros(
            (3, len(hour_by_zone)), np.int64
        )

    def serve(
        self,
        demand: np.ndarray,
        origins: np.ndarray,
        offered: np.ndarray,
        is_low_priority: np.ndarray,
    ) -> np.ndarray:
        self._send(origins, offered, demand)
        demand[is_low_priority] = 0.0
        donor_zones = (
            is_low_priority & (self._needy_zones(demand)[self._hour_of] > 0)
        ).nonzero()[0]
        arcs = self._arcs_from(donor_zones)
        inflows = iter((self._room[arcs] - self._limits[arcs]).tolist())
        self._send(
            donor_zones,
            np.array(
                [
                    sum(islice(inflows, degree), 0.0)
                    for degree in self._degrees[donor_zones].tolist()
                ]
            ),
            demand,
        )
        return self._limits[::2] - self._room[::2]

    def _send(
        self, origins: np.ndarray, offered: np.ndarray, demand: np.ndarray
    ) -> None:
        """Route the offers, updating ``demand`` and the residual capacities in place.

        ``cursors`` holds the index of the current offer for each unfinished hour.
        """
        origins = origins[offered > _FLOW_TOLERANCE_MW]
        offered = offered[offered > _FLOW_TOLERANCE_MW]
        hours = self._hour_of[origins]
        unmet_zone_counts = self._needy_zones(demand)
        sent = np.zeros(len(offered))
        cursors = np.diff(hours, prepend=-1).nonzero()[0]
        is_last = np.diff(hours, append=-1) != 0
        self._seen_by[:] = search_id = 0
        while len(cursors := cursors[unmet_zone_counts[hours[cursors]] > 0]):
            targets = self._nearest(
                origins[cursors], demand, search_id := search_id + 1
            )
            found = targets >= 0
            active_offers = cursors[found]
            targets = targets[found]
            requested = np.minimum(
                offered[active_offers] - sent[active_offers], demand[targets]
            )
            amounts = self._carry(origins[active_offers], targets, requested)
            sent[active_offers] += amounts
            demand[targets] -= amounts
            unmet_zone_counts[hours[active_offers]] -= ~(
                demand[targets] > _FLOW_TOLERANCE_MW
            )
            done = ~(found & (offered[cursors] - sent[cursors] > _FLOW_TOLERANCE_MW))
            cursors = (cursors + done)[~(done & is_last[cursors])]

    def _nearest(
        self, origins: np.ndarray, demand: np.ndarray, search_id: int
    ) -> np.ndarray:
        """Find the nearest zone with unmet demand for each of ``origins`` by breadth-first search.

        Returns -1 for an origin that reaches none, and prunes the zones it visited from later searches.
        """
        hour_by_zone = self._hour_of
        targets = self._targets
        targets[hour_by_zone[origins]] = -1
        zones = origins[self._seen_by[origins] < search_id]
        expanded = []
        while len(zones):
            self._seen_by[zones] = search_id
            # NumPy keeps the last value assigned to a repeated index, so assign in reverse to keep the first.
            matches = zones[demand[zones] > _FLOW_TOLERANCE_MW][::-1]
            targets[hour_by_zone[matches]] = matches
            expanded.append(zones[targets[hour_by_zone[zones]] < 0])
            arcs = self._arcs_from(expanded[-1])
            arcs = arcs[
                (self._room[arcs] > _FLOW_TOLERANCE_MW)
                & (self._seen_by[self._heads[arcs]] < search_id)
            ]
            zones = self._heads[arcs]
            self._came_by[zones[::-1]] = arcs[::-1]
            zones = zones[self._came_by[zones] == arcs]
        zones = np.concatenate([zones, *expanded])
        self._seen_by[zones[targets[hour_by_zone[zones]] < 0]] = _UNREACHABLE
        return targets[hour_by_zone[origins]]

    def _carry(
        self, origins: np.ndarray, zones: np.ndarray, amounts: np.ndarray
    ) -> np.ndarray:
        """Augment flow to ``zones`` along the last search's paths, and return ``amounts`` capped at each bottleneck."""
        paths, steps = np.arange(len(zones)), []
        while (not_at_origin := zones != origins[paths]).any():
            paths = paths[not_at_origin]
            arcs = self._came_by[zones[not_at_origin]]
            amounts[paths] = np.minimum(amounts[paths], self._room[arcs])
            steps.append((paths, arcs))
            zones = self._tails[arcs]
        if steps:
            paths, arcs = map(np.concatenate, zip(*steps))
            self._room[arcs] -= amounts[paths]
            self._room[arcs ^ 1] += amounts[paths]
        return amounts

    def _arcs_from(self, zones: np.ndarray) -> np.ndarray:
        degrees = self._degrees[zones]
        offsets = (self._arcs_end[zones] - degrees.cumsum()).repeat(degrees)
        return self._arcs[offsets + np.arange(len(offsets))]

    def _needy_zones(self, demand: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._hour_of[demand > _FLOW_TOLERANCE_MW], minlength=len(demand)
        )
