"""Routes and tracks against slow searches over all possibilities."""

import itertools
import time
from collections import defaultdict

import numpy as np
import pytest

from vitrine.analytics import conformity, tracks
from vitrine.functions.tracks import needed_points, on_sphere, place_in_order, to_segments
from vitrine.sources.tables import read_source

M = 1 / 111_194.93  # degrees of a metre


def test_signals_take_the_cheapest_segments_in_order():
    random = np.random.default_rng(5)
    for _ in range(60):
        route = on_sphere(*(random.integers(0, 4, (2, 5)) * 100 * M))
        points = on_sphere(*(random.uniform(-50, 350, (2, 4)) * M))
        away, along, length = to_segments(points, route[:-1], route[1:])
        cost = np.rint(away * 1000).astype(int)
        best = min(itertools.combinations_with_replacement(range(4), 4), key=lambda c: (cost[range(4), c].sum(), c))
        place, distance = place_in_order(points, route)
        starts = np.concatenate([[0], np.cumsum(length)])
        assert np.allclose(distance, away[range(4), best])
        assert np.allclose(place, starts[list(best)] + along[range(4), best])


def test_a_route_that_returns_along_its_street_is_matched_in_driving_order():
    out_and_back = np.abs(np.arange(-1000, 1001, 100)[::-1] * 1.0)
    route = on_sphere(np.zeros(21), (1000 - out_and_back) * M)
    place, distance = place_in_order(on_sphere([0] * 4, np.array([250, 950, 650, 150]) * M), route)
    assert np.allclose(place, [250, 950, 1350, 1850], atol=0.01) and np.allclose(distance, 0, atol=0.01)


def test_distances_to_segments_beyond_their_ends_and_of_no_length():
    away, along, length = to_segments(on_sphere([0, 30 * M, 0], [-50 * M, 50 * M, 130 * M]),
                                      on_sphere([0, 0], [0, 0]), on_sphere([0, 0], [100 * M, 0]))
    assert np.allclose(away, [[50, 50], [30, np.hypot(30, 50)], [30, 130]], atol=0.01)
    assert np.allclose(along, [[0, 0], [50, 0], [100, 0]], atol=0.01) and np.allclose(length, [100, 0], atol=0.01)


def _assert_minimal(points, kept, limit):
    spans = [(a, b, True) for a, b in zip(kept, kept[1:])] + [(a, b, False) for a, b in zip(kept, kept[2:])]
    for first, last, near in spans:
        away = to_segments(points[first + 1:last], points[[first]], points[[last]])[0]
        assert bool((away <= limit).all()) == near


def test_no_signal_is_dropped_too_far_away_or_kept_in_vain():
    random = np.random.default_rng(6)
    for size in [1, 2, 3] + [40] * 30:
        points = on_sphere(*(random.normal(0, 25, (2, size)).cumsum(axis=1) * M))
        kept = needed_points(points, 20.0)
        assert kept[0] == 0 and kept[-1] == size - 1 and len(set(kept)) == len(kept)
        _assert_minimal(points, kept, 20.0)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    by_trip = defaultdict(list)
    for row in sorted(tracks.trip_signals(spark, folder).collect(), key=lambda r: r.timestamp_gps):
        by_trip[row.id_viagem].append(row)
    kept = defaultdict(list)
    for row in sorted(tracks.simplify_trip_tracks(spark, folder).collect(), key=lambda r: r.timestamp_gps):
        kept[row.id_viagem].append(row)
    assert set(kept) == set(by_trip)
    for trip, signals in by_trip.items():
        times = [s.timestamp_gps for s in signals]
        _assert_minimal(on_sphere([s.latitude for s in signals], [s.longitude for s in signals]),
                        [times.index(k.timestamp_gps) for k in kept[trip]], tracks.TRACK_ERROR_M)

    routes = {r.shape_id for r in conformity.route_positions(read_source(spark, folder, "viagem_planejada")).collect()}
    placed = tracks.match_trips_to_route(spark, folder).collect()
    assert (sorted((r.id_viagem, r.timestamp_gps) for r in placed)
            == sorted((t, s.timestamp_gps) for t, signals in by_trip.items() for s in signals if s.shape_id in routes))
    last = {}
    for row in sorted(placed, key=lambda r: r.timestamp_gps):
        assert row.posicao_m >= 0 and row.distancia_m >= 0
        last[row.id_viagem] = row.posicao_m
    assert np.median(list(last.values())) > 1000


def test_many_tracks_are_reduced_at_once():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 60, 2000)
    # Made-up tracks that wander some 30 m from one signal to the next.
    points = on_sphere(*(start + np.cumsum(rng.normal(0, 2e-4, sizes.sum())) for start in (-22.9, -43.2)))
    began = time.process_time()
    kept = needed_points(points, 20.0, sizes)
    assert time.process_time() - began < 5
    firsts = np.cumsum(sizes) - sizes
    alone = [first + needed_points(points[first:first + size], 20.0) for first, size in zip(firsts[:50], sizes)]
    assert np.concatenate(alone).tolist() == kept[kept < firsts[50]].tolist()
