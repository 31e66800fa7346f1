"""Positions against lines on a sphere, for whole arrays at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from vitrine.functions.geo import EARTH_RADIUS_M


def on_sphere(lat, lon) -> np.ndarray:
    """Unit vectors (one row each) of positions in degrees."""
    lat, lon = np.radians(np.asarray(lat, float)), np.radians(np.asarray(lon, float))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def _directions(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors across and along each segment, and its length as an angle."""
    across = np.cross(starts, ends)
    size = np.linalg.norm(across, axis=1, keepdims=True)
    some_axis = np.eye(3)[np.argmin(np.abs(starts), axis=1)]
    across = np.where(size > 1e-14, across, np.cross(starts, some_axis))
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    length = np.where(size[:, 0] > 1e-14, np.arctan2(size[:, 0], np.sum(starts * ends, axis=1)), 0.0)
    return across, np.cross(across, starts), length


def _nearest(x: np.ndarray, y: np.ndarray, z: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Metres from a segment, and the angle along it to the nearest place, of points given in the segment's directions."""
    along = np.arctan2(y, x)
    # Beyond an end the nearest place is the end that is nearer around the circle.
    behind = (along < 0) | (along > length / 2 + np.pi)
    along = np.where(behind, 0.0, np.minimum(along, length))
    chord = np.sqrt(z ** 2 + (x - np.cos(along)) ** 2 + (y - np.sin(along)) ** 2)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / 2, 1.0)), along


def to_segments(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Metres from each point to each segment, metres along it to the nearest place, and the segments' lengths.

    Points and segment ends are unit vectors. A segment whose ends are equal is a point.
    """
    across, ahead, length = _directions(starts, ends)
    away, along = _nearest(points @ starts.T, points @ ahead.T, points @ across.T, length)
    return away, along * EARTH_RADIUS_M, length * EARTH_RADIUS_M


def place_in_order(points: np.ndarray, route: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Metres along ``route`` and from it for each point, so that no point lies on an earlier segment than the last.

    The segments chosen have the least sum of distances; of equal sums, the earliest ones. Distances are
    summed in whole millimetres, so that equal sums are recognised.
    """
    away, along, length = to_segments(points, route[:-1], route[1:])
    steps = np.rint(away * 1000).astype(np.int64)
    # improves[i, j]: ending at segment j costs less than ending at any earlier one, for the first i + 1 points.
    improves = np.empty(steps.shape, bool)
    total = np.zeros(steps.shape[1], np.int64)
    for i, row in enumerate(steps):
        total = total + row
        best = np.minimum.accumulate(total)
        improves[i, 0], improves[i, 1:] = True, total[1:] < best[:-1]
        total = best
    chosen, reach = np.empty(len(points), np.int64), steps.shape[1]
    for i in range(len(points) - 1, -1, -1):
        chosen[i] = np.flatnonzero(improves[i, :reach])[-1]
        reach = chosen[i] + 1
    rows = np.arange(len(points))
    before = np.concatenate([[0.0], np.cumsum(length)[:-1]])
    return before[chosen] + along[rows, chosen], away[rows, chosen]


def _farthest(points: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span of points, the one between its ends that is farthest from the line between them, and its metres."""
    middle, most = first.copy(), np.zeros(len(first))
    wide = np.flatnonzero(last - first > 1)
    if len(wide):
        inside = (last - first)[wide] - 1
        begins = np.cumsum(inside) - inside
        span = np.repeat(np.arange(len(wide)), inside)
        place = np.arange(len(span)) - begins[span] + first[wide][span] + 1
        starts, here = points[first[wide]], points[place]
        across, ahead, length = _directions(starts, points[last[wide]])
        x, y, z = (np.einsum("ij,ij->i", here, direction[span]) for direction in (starts, ahead, across))
        away = _nearest(x, y, z, length[span])[0]
        most[wide] = np.maximum.reduceat(away, begins)
        top = np.flatnonzero(away == most[wide][span])
        middle[wide] = place[top[np.searchsorted(top, begins)]]
    return middle, most


def needed_points(points: np.ndarray, limit_m: float, sizes: Sequence[int] | None = None) -> np.ndarray:
    """Indexes of points that keep a track's shape: each other one is within ``limit_m`` of the line between its neighbours.

    The track is split at the farthest point until all others are near enough. Then points are left out while the
    line between their neighbours still passes near enough, so none of those that stay can be spared.

    ``points`` may hold many tracks one after another, of ``sizes`` points each. Every step is taken for all of them at once.
    """
    sizes = np.array([len(points)] if sizes is None else sizes, np.int64)
    lasts = np.cumsum(sizes) - 1
    firsts = lasts - sizes + 1
    kept = np.zeros(len(points), bool)
    kept[firsts] = kept[lasts] = True
    first, last = firsts, lasts
    while len(first):
        middle, away = _farthest(points, first, last)
        split = away > limit_m
        first, middle, last = first[split], middle[split], last[split]
        kept[middle] = True
        first, last = np.concatenate([first, middle]), np.concatenate([middle, last])

    order = np.flatnonzero(kept)
    before, after = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    before[order[1:]], after[order[:-1]] = order[:-1], order[1:]
    several = sizes > 2
    first, last = firsts[several], lasts[several]
    at = after[first]
    while len(at):
        going = at != last
        first, last, at = first[going], last[going], at[going]
        left, right = before[at], after[at]
        spare = _farthest(points, left, right)[1] <= limit_m
        kept[at[spare]] = False
        after[left[spare]], before[right[spare]] = right[spare], left[spare]
        at = np.where(spare & (left != first), left, right)
    return np.flatnonzero(kept)
