"""Trips against their routes: GPS coverage, route conformity and reconstruction.

Pings are attached to trips with an as-of step rather than a range join: the
trip departures of a vehicle and day are merged into its ping timeline and
each ping takes the latest departure before it, so no (trip, ping) pairs are
ever formed. Route distance uses a grid: every route segment is registered in
the grid cells its buffer reaches, and a ping only meets the segments of its
own cell.
"""

from __future__ import annotations

from collections.abc import Sequence


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.analytics.gps import line_terminals, valid_pings
from vitrine.analytics.trips import day_type, finished_trips, latest_trips
from vitrine.functions.clock import epoch_micros
from vitrine.functions.geo import haversine_m, point_lat, point_lon, wkt_linestring_ok, wkt_point_ok
from vitrine.operators.windows import US
from vitrine.session import new_run_folder
from vitrine.sinks.targets import Target, replace
from vitrine.sources.tables import read_source

# Wider than a road and the error of a position, narrower than a city block or two.
ROUTE_BUFFER_M = 100.0
TERMINAL_RADIUS_M = 400.0
GRID_DEG = 0.005
M_PER_DEG_LAT = 110_540.0
M_PER_DEG_LON_EQUATOR = 111_320.0


def trip_signal_coverage(spark: SparkSession, src_dir: str) -> DataFrame:
    """Minutes of each trip and the share of them with at least one ping of its vehicle.

    A trip's clock minutes are expanded and matched with the distinct minutes in which the vehicle pinged by an
    equi-join on (vehicle, minute).
    """
    trips = finished_trips(read_source(spark, src_dir, "viagem_completa"))
    first = F.date_trunc("minute", "datetime_partida")
    last = F.date_trunc("minute", "datetime_chegada")
    minutes = trips.select("id_viagem", "id_veiculo", F.explode(
        F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minuto"))
    pings = (read_source(spark, src_dir, "posicao_gps", ["id_veiculo", "timestamp_gps"])
             .select("id_veiculo", F.date_trunc("minute", "timestamp_gps").alias("minuto")).distinct())
    signal = minutes.join(pings, ["id_veiculo", "minuto"], "left_semi")
    with_signal = signal.groupBy("id_viagem").agg(F.count(F.lit(1)).alias("minutos_com_sinal"))
    total = trips.select("id_viagem", (F.timestamp_diff("MINUTE", first, last) + 1).alias("minutos_viagem"))
    out = total.join(with_signal, "id_viagem", "left").fillna(0, ["minutos_com_sinal"])
    return out.select("id_viagem", "minutos_viagem", "minutos_com_sinal",
                      (100.0 * F.col("minutos_com_sinal") / F.col("minutos_viagem"))
                      .alias("perc_conformidade_registros"))


def pings_of_trips(trips: DataFrame, pings: DataFrame) -> DataFrame:
    """Attach to each ping the trip its vehicle was running (as-of departure, before arrival)."""
    t = trips.select("id_viagem", "id_veiculo", "shape_id", "datetime_partida", "datetime_chegada")
    days = F.sequence(F.to_date("datetime_partida"), F.to_date("datetime_chegada"))
    markers = t.select("id_veiculo", F.explode(days).alias("_day"), "id_viagem", "shape_id",
                       "datetime_partida", "datetime_chegada")
    markers = markers.select(
        "id_veiculo", "_day",
        F.greatest(F.col("datetime_partida"), F.col("_day").cast("timestamp_ntz")).alias("_t"),
        F.struct("id_viagem", "shape_id", "datetime_chegada").alias("_trip"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"))
    p = pings.select("id_veiculo", F.to_date("timestamp_gps").alias("_day"),
                     F.col("timestamp_gps").alias("_t"),
                     F.lit(None).cast(markers.schema["_trip"].dataType).alias("_trip"),
                     "latitude", "longitude")
    w = (Window.partitionBy("id_veiculo", "_day").orderBy("_t", F.col("_trip").isNull())
         .rowsBetween(Window.unboundedPreceding, 0))
    tagged = markers.unionByName(p).withColumn("_cur", F.last("_trip", ignorenulls=True).over(w))
    return (tagged.where(F.col("_trip").isNull() & F.col("_cur").isNotNull()
                         & (F.col("_t") <= F.col("_cur.datetime_chegada")))
            .select("id_veiculo", F.col("_t").alias("timestamp_gps"), "latitude", "longitude",
                    F.col("_cur.id_viagem").alias("id_viagem"), F.col("_cur.shape_id").alias("shape_id")))


def route_positions(plan: DataFrame) -> DataFrame:
    """Positions ``p`` (``lon, lat``), in order, of each shape's newest well-formed line string."""
    shapes = (plan.where(F.coalesce(wkt_linestring_ok("shape"), F.lit(False)))
              .groupBy("shape_id").agg(F.max(F.struct("data_shape", "shape")).alias("_s"))
              .select("shape_id", F.col("_s.shape").alias("shape")))
    body = F.regexp_replace(F.regexp_extract("shape", r"\(([^()]*)\)", 1), r"\s+", " ")
    pts = F.transform(F.split(body, ","), lambda p: F.struct(
        F.split(F.trim(p), r"\s+").getItem(0).cast("double").alias("lon"),
        F.split(F.trim(p), r"\s+").getItem(1).cast("double").alias("lat")))
    return shapes.select("shape_id", pts.alias("p"))


def route_segments(plan: DataFrame) -> DataFrame:
    """Segments of each shape's newest well-formed line string."""
    withpts, n = route_positions(plan), F.size("p")
    segs = withpts.select("shape_id", F.explode(F.arrays_zip(
        F.slice("p", 1, n - 1).alias("a"), F.slice("p", 2, n - 1).alias("b"))).alias("s"))
    return segs.select("shape_id", F.col("s.a.lat").alias("lat1"), F.col("s.a.lon").alias("lon1"),
                       F.col("s.b.lat").alias("lat2"), F.col("s.b.lon").alias("lon2"))


def _cells_covering(lo, hi, grid: float):
    return F.sequence(F.floor(lo / grid), F.floor(hi / grid))


def on_route(pings: DataFrame, segments: DataFrame, buffer_m: float = ROUTE_BUFFER_M,
             grid: float = GRID_DEG, key: Sequence[str] = ("id_veiculo", "timestamp_gps")) -> DataFrame:
    """Add ``na_rota``: the ping lies within ``buffer_m`` of its trip's shape.

    ``key`` identifies a ping (unique in ``pings``); hits found through the
    grid are joined back on it.
    """
    key = list(key)
    pad_lat = buffer_m / M_PER_DEG_LAT
    cos_lat = F.cos(F.radians(F.least(F.greatest(F.abs("lat1"), F.abs("lat2")) + pad_lat, F.lit(89.0))))
    pad_lon = F.lit(buffer_m) / (M_PER_DEG_LON_EQUATOR * cos_lat)
    cells = segments.select(
        "*",
        F.explode(_cells_covering(F.least("lat1", "lat2") - pad_lat, F.greatest("lat1", "lat2") + pad_lat,
                                  grid)).alias("_cy"))
    cells = cells.select(
        "*", F.explode(_cells_covering(F.least("lon1", "lon2") - pad_lon,
                                       F.greatest("lon1", "lon2") + pad_lon, grid)).alias("_cx"))
    p = pings.withColumn("_cy", F.floor(F.col("latitude") / grid)).withColumn(
        "_cx", F.floor(F.col("longitude") / grid))
    cand = p.join(cells, ["shape_id", "_cy", "_cx"])
    kx = M_PER_DEG_LON_EQUATOR * F.cos(F.radians("latitude"))
    ax, ay = (F.col("lon1") - F.col("longitude")) * kx, (F.col("lat1") - F.col("latitude")) * M_PER_DEG_LAT
    bx, by = (F.col("lon2") - F.col("longitude")) * kx, (F.col("lat2") - F.col("latitude")) * M_PER_DEG_LAT
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    tt = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(ax * dx + ay * dy) / len2))).otherwise(0.0)
    dist = F.sqrt(F.pow(ax + tt * dx, 2) + F.pow(ay + tt * dy, 2))
    hits = cand.where(dist <= buffer_m).select(*key).distinct()
    return (p.join(hits.withColumn("na_rota", F.lit(True)), key, "left")
            .fillna(False, ["na_rota"]).drop("_cy", "_cx"))


def trip_route_conformity(spark: SparkSession, src_dir: str,
                          buffer_m: float = ROUTE_BUFFER_M) -> DataFrame:
    """Share of each trip's valid pings within ``buffer_m`` of its planned shape.

    Trips without an arrival are left out; those without a well-formed shape get a NULL share.
    """
    trips = finished_trips(read_source(spark, src_dir, "viagem_completa"))
    pings = valid_pings(read_source(spark, src_dir, "posicao_gps"))
    tagged = pings_of_trips(trips, pings)
    plan = read_source(spark, src_dir, "viagem_planejada", ["shape_id", "data_shape", "shape"])
    segs = route_segments(plan)
    known = segs.select("shape_id", F.lit(True).alias("_known")).distinct()
    per_trip = on_route(tagged, segs, buffer_m).groupBy("id_viagem").agg(
        F.count(F.lit(1)).alias("sinais"), F.count_if("na_rota").alias("_hits"))
    out = (trips.select("id_viagem", "shape_id").join(per_trip, "id_viagem", "left").join(known, "shape_id", "left")
           .withColumn("sinais_na_rota", F.when(F.col("_known"), F.col("_hits"))))
    return out.select(
        "id_viagem", "shape_id",
        F.coalesce("sinais", F.lit(0)).cast("bigint").alias("sinais"),
        F.col("sinais_na_rota").cast("bigint").alias("sinais_na_rota"),
        F.when(F.col("sinais") > 0, 100.0 * F.col("sinais_na_rota") / F.col("sinais"))
        .alias("perc_conformidade_shape"))


def complete_trip_table(spark: SparkSession, src_dir: str) -> DataFrame:
    """Publish completed trips with their day type, route conformity and signal coverage."""
    trips = latest_trips(read_source(spark, src_dir, "viagem_completa"))
    table = (trips.join(trip_route_conformity(spark, src_dir).select("id_viagem", "perc_conformidade_shape"), "id_viagem", "left")
             .join(trip_signal_coverage(spark, src_dir).select("id_viagem", "perc_conformidade_registros"), "id_viagem", "left")
             .select("data", "consorcio", day_type("data").alias("tipo_dia"), "id_empresa", "id_veiculo", "id_viagem",
                     F.col("servico_informado").alias("servico"), "shape_id", "sentido", "datetime_partida", "datetime_chegada",
                     "tempo_viagem", "distancia_planejada", "perc_conformidade_shape", "perc_conformidade_registros", "versao_modelo"))
    target = Target(f"{new_run_folder(spark, 'trip_table')}/viagem_onibus_completa", "data", "day")
    replace(target, table)
    return target.read(spark, table.schema)


OVERNIGHT_HOURS = 3


def reconstruct_trips(pings: DataFrame, plan: DataFrame,
                      radius_m: float = TERMINAL_RADIUS_M) -> DataFrame:
    """Trips as moves between two terminals of the line a vehicle serves.

    Rows have the shape of the completed-trip table: ``id_viagem`` is vehicle,
    line, direction and departure (``yyyyMMddHHmmss``) joined by ``-``, and
    ``tempo_viagem`` is whole minutes.

    Each valid ping is tagged with the terminal of its line it stands within
    ``radius_m`` of; consecutive pings at one terminal form a visit (gaps and
    islands per vehicle and day). A trip leaves a visit at its last ping and
    arrives at the next visit of a different terminal at its first ping, when
    the plan has a direction from the first terminal to the second. A trip may pass midnight if it
    takes at most ``OVERNIGHT_HOURS``; a longer gap is the night's rest of the vehicle.
    """
    terms = line_terminals(plan.select("servico", "start_pt", "end_pt"))
    tagged = pings.where(F.col("servico").isNotNull()).join(terms, "servico", "left")
    hit = F.filter(F.coalesce(F.col("terminais"), F.array()),
                   lambda t: haversine_m(F.col("latitude"), F.col("longitude"), t["lat"], t["lon"]) <= radius_m)
    nearest = F.array_min(F.transform(hit, lambda t: F.struct(
        haversine_m(F.col("latitude"), F.col("longitude"), t["lat"], t["lon"]).alias("d"),
        t["lat"].alias("lat"), t["lon"].alias("lon"))))
    at = tagged.select("id_veiculo", "servico", "timestamp_gps", F.to_date("timestamp_gps").alias("_day"),
                       F.struct(nearest["lat"].alias("lat"), nearest["lon"].alias("lon")).alias("_term"))
    at = at.withColumn("_term", F.when(F.col("_term.lat").isNotNull(), F.col("_term")))
    w = Window.partitionBy("id_veiculo", "_day").orderBy("timestamp_gps")
    stops = at.withColumn("_prev", F.lag(F.struct("_term", "servico")).over(w))
    stops = stops.where(F.col("_term").isNotNull())
    new_visit = (F.col("_prev").isNull() | ~F.col("_prev._term").eqNullSafe(F.col("_term"))
                 | ~F.col("_prev.servico").eqNullSafe(F.col("servico")))
    stops = stops.withColumn("_visit", F.sum(new_visit.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    visits = stops.groupBy("id_veiculo", "_day", "_visit").agg(
        F.first("servico").alias("servico"), F.first("_term").alias("_term"),
        F.min("timestamp_gps").alias("_in"), F.max("timestamp_gps").alias("_out"))
    wv = Window.partitionBy("id_veiculo").orderBy("_in")
    legs = visits.select("id_veiculo", "_day", "servico", F.col("_term").alias("_from"),
                         F.col("_out").alias("datetime_partida"),
                         F.lead("_term").over(wv).alias("_to"),
                         F.lead("_in").over(wv).alias("datetime_chegada"),
                         F.lead("servico").over(wv).alias("_next_line"))
    legs = legs.where(F.col("_to").isNotNull() & (F.col("_next_line") == F.col("servico"))
                      & ~F.col("_from").eqNullSafe(F.col("_to"))
                      & ((F.to_date("datetime_chegada") == F.col("_day"))
                         | (epoch_micros("datetime_chegada") - epoch_micros("datetime_partida") <= OVERNIGHT_HOURS * 3600 * US)))
    directions = (plan.where(F.coalesce(wkt_point_ok("start_pt"), F.lit(False))
                             & F.coalesce(wkt_point_ok("end_pt"), F.lit(False)))
                  .select("servico", "sentido",
                          F.struct(point_lat("start_pt").alias("lat"), point_lon("start_pt").alias("lon")).alias("_from"),
                          F.struct(point_lat("end_pt").alias("lat"), point_lon("end_pt").alias("lon")).alias("_to"))
                  .distinct())
    trips = legs.join(directions, ["servico", "_from", "_to"])
    minutes = F.floor((epoch_micros("datetime_chegada") - epoch_micros("datetime_partida")) / (60 * US))
    trip_id = F.concat_ws("-", "id_veiculo", "servico", "sentido",
                          F.date_format("datetime_partida", "yyyyMMddHHmmss"))
    return trips.select(trip_id.alias("id_viagem"), F.col("_day").alias("data"), "id_veiculo",
                        F.col("servico").alias("servico_informado"), "sentido", "datetime_partida",
                        "datetime_chegada", minutes.cast("bigint").alias("tempo_viagem"))


def reconstruct_trips_from_gps(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips rebuilt from valid pings and the plan's terminal points."""
    pings = valid_pings(read_source(spark, src_dir, "posicao_gps"))
    plan = read_source(spark, src_dir, "viagem_planejada", ["servico", "sentido", "start_pt", "end_pt"])
    return reconstruct_trips(pings, plan)


# Check SQL (DuckDB): minutes of each trip with a signal.
TRIP_SIGNAL_COVERAGE_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_viagem
    ORDER BY datetime_processamento DESC) AS rn FROM (SELECT DISTINCT * FROM viagem_completa)) WHERE rn = 1),
t AS (SELECT * FROM latest WHERE datetime_chegada IS NOT NULL AND datetime_chegada >= datetime_partida),
m AS (SELECT id_viagem, id_veiculo, unnest(generate_series(date_trunc('minute', datetime_partida),
        date_trunc('minute', datetime_chegada), INTERVAL 1 MINUTE)) AS minuto FROM t),
p AS (SELECT DISTINCT id_veiculo, date_trunc('minute', timestamp_gps) AS minuto FROM posicao_gps)
SELECT id_viagem, count(*) AS minutos_viagem, count(p.minuto) AS minutos_com_sinal,
       100.0 * count(p.minuto) / count(*) AS perc_conformidade_registros
FROM m LEFT JOIN p USING (id_veiculo, minuto) GROUP BY 1
"""
