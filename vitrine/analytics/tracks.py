"""The way each trip took: signals placed along the planned route, and tracks reduced to their shape.

The signals of a trip become one row, as many as it sent on its way, and so does each route. What
depends on the order of the signals then works on the arrays of one trip at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.analytics.conformity import pings_of_trips, route_positions
from vitrine.analytics.gps import valid_pings
from vitrine.analytics.trips import finished_trips
from vitrine.functions.tracks import needed_points, on_sphere, place_in_order
from vitrine.sources.tables import read_source

TRACK_ERROR_M = 20.0
SIGNALS_AT_ONCE = 200_000


def trip_signals(spark: SparkSession, src_dir: str) -> DataFrame:
    """Signals that vehicles sent during completed trips."""
    return pings_of_trips(finished_trips(read_source(spark, src_dir, "viagem_completa")),
                          valid_pings(read_source(spark, src_dir, "posicao_gps")))


def _tracks(signals: DataFrame, *keys: str) -> DataFrame:
    """One row a trip with its signals in order of time: ``t``, ``lat`` and ``lon``."""
    sent = F.sort_array(F.collect_list(F.struct("timestamp_gps", "latitude", "longitude")))
    return (signals.groupBy("id_viagem", *keys).agg(sent.alias("s"))
            .select("id_viagem", *keys, F.col("s.timestamp_gps").alias("t"), F.col("s.latitude").alias("lat"),
                    F.col("s.longitude").alias("lon")))


def signals_along_route(signals: DataFrame, plan: DataFrame) -> DataFrame:
    """Metres along the planned route, and from it, for every signal of a trip with a well-formed route.

    No signal lies on an earlier segment than the one before it, so a bus can't jump back where the route
    crosses itself or returns along the same street. Trips without a well-formed route have no rows.
    """
    routes = route_positions(plan).select("shape_id", F.col("p.lat").alias("route_lat"), F.col("p.lon").alias("route_lon"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for trip in batch.itertuples():
                along, away = place_in_order(on_sphere(trip.lat, trip.lon), on_sphere(trip.route_lat, trip.route_lon))
                yield pd.DataFrame({"id_viagem": trip.id_viagem, "timestamp_gps": trip.t, "posicao_m": along, "distancia_m": away})

    return _tracks(signals, "shape_id").join(routes, "shape_id").mapInPandas(
        place, "id_viagem string, timestamp_gps timestamp_ntz, posicao_m double, distancia_m double")


def match_trips_to_route(spark: SparkSession, src_dir: str) -> DataFrame:
    """How far along its planned route the bus was at every signal of a completed trip."""
    plan = read_source(spark, src_dir, "viagem_planejada", ["shape_id", "data_shape", "shape"])
    return signals_along_route(trip_signals(spark, src_dir), plan)


def simplified_tracks(signals: DataFrame, error_m: float = TRACK_ERROR_M) -> DataFrame:
    """The signals that keep each track's shape: those left out lie within ``error_m`` of the line that remains."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch.t.map(len).to_numpy()
            # Tracks are reduced many at a time, but no more than memory holds with ease.
            for _, some in batch.groupby((np.cumsum(sizes) - sizes) // SIGNALS_AT_ONCE):
                t, lat, lon = (np.concatenate(some[name].to_list()) for name in ("t", "lat", "lon"))
                count = some.t.map(len).to_numpy()
                kept = needed_points(on_sphere(lat, lon), error_m, count)
                yield pd.DataFrame({"id_viagem": np.repeat(some.id_viagem.to_numpy(), count)[kept], "timestamp_gps": t[kept],
                                    "latitude": lat[kept], "longitude": lon[kept]})

    return _tracks(signals).mapInPandas(reduce, "id_viagem string, timestamp_gps timestamp_ntz, latitude double, longitude double")


def simplify_trip_tracks(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each completed trip's track with as few signals as its shape needs, for maps and downloads."""
    return simplified_tracks(trip_signals(spark, src_dir))
