"""Operators on small frames built here, checked against direct computation.

All rows here (stations, tickets, incidents, routes, pings) are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, StringType, StructField, StructType,
                               TimestampNTZType)

from vitrine.analytics.conformity import on_route, reconstruct_trips, route_segments
from vitrine.analytics.rain import station_cells
from vitrine.analytics.tickets import near_in_space_and_time
from vitrine.functions.geo import haversine_m, wkt_linestring_ok, wkt_point_ok
from vitrine.operators import marks
from vitrine.operators.dedupe import dedupe_by_composite_key, latest_per_key
from vitrine.operators.windows import previous_in_entity, rolling_sums

T0 = dt.datetime(2024, 1, 1)


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371000 * math.asin(min(1, math.sqrt(a)))


def test_capped_marks(spark):
    schema = StructType([StructField("d", DateType())])
    empty = spark.createDataFrame([], schema)
    assert marks.mark_capped_today(empty, "d", dt.date(2024, 1, 10)) is None
    df = spark.createDataFrame([(dt.date(2024, 1, 20),), (None,), (dt.date(2022, 1, 1),)], schema)
    assert marks.mark_capped_today(df, "d", dt.date(2024, 1, 12)) == dt.date(2024, 1, 12)
    assert marks.mark_capped_end(df, "d", dt.date(2024, 2, 1)) == dt.date(2024, 1, 20)
    assert marks.mark_with_floor(df.where(F.col("d") < "2023-01-01"), "d", dt.date(2024, 1, 1),
                                 dt.date(2022, 6, 1)) is None


def test_latest_per_key_prefers_greater_order_then_non_null(spark):
    schema = StructType([StructField("k", StringType()), StructField("t", TimestampNTZType()),
                         StructField("v", DoubleType())])
    rows = [("a", T0, 1.0), ("a", T0 + dt.timedelta(hours=1), None), ("a", T0 + dt.timedelta(hours=1), 0.2),
            ("b", T0, None), ("b", T0, None)]
    out = {r.k: (r.t, r.v) for r in latest_per_key(spark.createDataFrame(rows, schema), "k", ["t", "v"]).collect()}
    assert out == {"a": (T0 + dt.timedelta(hours=1), 0.2), "b": (T0, None)}


def test_dedupe_by_composite_key(spark):
    schema = StructType([StructField("id_estacao", StringType()), StructField("t", StringType()),
                         StructField("carga", TimestampNTZType()), StructField("v", DoubleType())])
    rows = [("1", "2024-01-01 00:15:00", T0, 0.2), ("1", "2024-01-01 00:15:00", T0 + dt.timedelta(1), 0.4),
            ("2", "2024-01-01 00:15:00", T0, 0.0)]
    out = dedupe_by_composite_key(spark.createDataFrame(rows, schema), ["id_estacao", "t"], ["carga"])
    got = {r.primary_key: r.v for r in out.collect()}
    assert got == {"1_2024-01-01 00:15:00": 0.4, "2_2024-01-01 00:15:00": 0.0}


def test_haversine_matches_direct_formula(spark):
    pts = [(-22.9, -43.2, -22.95, -43.1), (0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)]
    schema = "a double, b double, c double, d double"
    got = [r[0] for r in spark.createDataFrame(pts, schema).select(haversine_m("a", "b", "c", "d")).collect()]
    for g, p in zip(got, pts):
        assert math.isclose(g, _hav(*p), rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("text,point,line", [
    ("POINT(-43.2 -22.9)", True, False),
    ("point ( -43.2   -22.9 ) ", True, False),
    ("POINT(-43.2)", False, False),
    ("POINT(200 10)", False, False),
    ("LINESTRING(-43.2 -22.9, -43.1 -22.8)", False, True),
    ("LINESTRING(-43.2 -22.9)", False, False),
    ("LINESTRING(-43.2 -22.9, -43.1", False, False),
    ("LINESTRING(-43.2 -22.9, -43.1 -95)", False, False),
])
def test_wkt_checks(spark, text, point, line):
    row = spark.createDataFrame([(text,)], "g string").select(
        wkt_point_ok("g").alias("p"), wkt_linestring_ok("g").alias("l")).first()
    assert (row.p, row.l) == (point, line)


def _readings(n=400, seed=7):
    rnd = random.Random(seed)
    rows, t = [], T0
    for i in range(n):
        t = t + dt.timedelta(minutes=rnd.choice([15, 15, 15, 30, 45, 300, 2000]))
        rows.append((rnd.choice(["s1", "s2"]), t, rnd.choice([None, 0.0, 0.2, 1.4, 12.0])))
    return rows


def test_rolling_sums_across_many_blocks(spark):
    rows = _readings()
    schema = StructType([StructField("st", StringType()), StructField("t", TimestampNTZType()),
                         StructField("v", DoubleType())])
    spans = {"h1": 3600, "h24": 86400, "h96": 4 * 86400}
    # blocks of six hours: most windows cross one or more block edges
    out = rolling_sums(spark.createDataFrame(rows, schema), ["st"], "t", "v", spans, block_seconds=6 * 3600)
    got = {(r.st, r.t): (r.h1, r.h24, r.h96) for r in out.collect()}
    assert len(got) == len(rows)
    for st, t, _ in rows:
        want = []
        for secs in spans.values():
            vals = [v for s, u, v in rows if s == st and t - dt.timedelta(seconds=secs) < u <= t and v is not None]
            want.append(sum(vals) if vals else None)
        for g, w in zip(got[(st, t)], want):
            assert (g is None and w is None) or math.isclose(g, w, abs_tol=1e-9)


def test_previous_in_entity_across_silent_days(spark):
    schema = StructType([StructField("v", StringType()), StructField("t", TimestampNTZType()),
                         StructField("x", DoubleType())])
    rows = [("a", T0 + dt.timedelta(hours=1), 1.0), ("a", T0 + dt.timedelta(days=3, hours=2), 2.0),
            ("a", T0 + dt.timedelta(days=3, hours=3), 3.0), ("b", T0 + dt.timedelta(days=3), 9.0)]
    out = previous_in_entity(spark.createDataFrame(rows, schema), ["v"], "t", ["x"])
    got = {(r.v, r.t): r.prev_x for r in out.collect()}
    assert got == {("a", rows[0][1]): None, ("a", rows[1][1]): 1.0, ("a", rows[2][1]): 2.0,
                   ("b", rows[3][1]): None}


def test_station_cells_pick_nearest_centre(spark):
    stations = spark.createDataFrame([("s", -12.50, -31.49)], "id_estacao string, lat double, lon double")
    cells = spark.createDataFrame([(-12.52, -31.48), (-12.48, -31.48), (-12.52, -31.52), (-12.60, -31.60)],
                                  "latitude double, longitude double")
    got = station_cells(stations, cells).collect()
    assert [(r.latitude, r.longitude) for r in got] == [(-12.52, -31.48)]


def test_near_in_space_and_time_matches_brute_force(spark):
    rnd = random.Random(3)
    tickets = [(f"t{i}", T0 + dt.timedelta(hours=rnd.uniform(0, 72)), -22.9 + rnd.uniform(-0.03, 0.03),
                -43.2 + rnd.uniform(-0.03, 0.03)) for i in range(60)]
    incs = [(f"e{i}", T0 + dt.timedelta(hours=rnd.uniform(0, 72)), -22.9 + rnd.uniform(-0.03, 0.03),
             -43.2 + rnd.uniform(-0.03, 0.03)) for i in range(15)]
    schema_t = "id_chamado string, data_inicio timestamp_ntz, latitude double, longitude double"
    schema_i = "id_evento string, data_inicio timestamp_ntz, latitude double, longitude double"
    out = near_in_space_and_time(spark.createDataFrame(tickets, schema_t),
                                 spark.createDataFrame(incs, schema_i), 1000.0, 24)
    got = {(r.id_chamado, r.id_evento) for r in out.collect()}
    want = {(t[0], e[0]) for t in tickets for e in incs
            if _hav(t[2], t[3], e[2], e[3]) <= 1000 and dt.timedelta(0) <= t[1] - e[1] <= dt.timedelta(hours=24)}
    assert got == want and want


def _seg_dist(lat, lon, a, b):
    kx = 111320.0 * math.cos(math.radians(lat))
    ax, ay = (a[1] - lon) * kx, (a[0] - lat) * 110540.0
    bx, by = (b[1] - lon) * kx, (b[0] - lat) * 110540.0
    dx, dy = bx - ax, by - ay
    tt = 0.0 if dx * dx + dy * dy == 0 else max(0.0, min(1.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
    return math.hypot(ax + tt * dx, ay + tt * dy)


def test_on_route_matches_brute_force(spark):
    route = [(-22.90, -43.20), (-22.91, -43.17), (-22.93, -43.16), (-22.96, -43.16)]
    wkt = "LINESTRING(" + ", ".join(f"{lon} {lat}" for lat, lon in route) + ")"
    plan = spark.createDataFrame([("s1", dt.date(2024, 1, 1), wkt)], "shape_id string, data_shape date, shape string")
    rnd = random.Random(5)
    pings = [("s1", i, -22.90 - rnd.uniform(0, 0.07), -43.20 + rnd.uniform(0, 0.05)) for i in range(200)]
    df = spark.createDataFrame(pings, "shape_id string, n int, latitude double, longitude double")
    # Spread the pings over several partitions so a hit must find its own ping again.
    df = df.repartition(7)
    out = on_route(df, route_segments(plan), 500.0, key=["n"]).collect()
    got = sorted((r.n, r.na_rota) for r in out)
    want = sorted((n, min(_seg_dist(lat, lon, a, b) for a, b in zip(route, route[1:])) <= 500.0)
                  for _, n, lat, lon in pings)
    assert got == want and any(w[1] for w in want) and not all(w[1] for w in want)


def test_reconstruct_one_trip_between_terminals(spark):
    a, b = (-22.90, -43.20), (-22.95, -43.15)
    plan = spark.createDataFrame(
        [("100", "I", f"POINT({a[1]} {a[0]})", f"POINT({b[1]} {b[0]})"),
         ("100", "V", f"POINT({b[1]} {b[0]})", f"POINT({a[1]} {a[0]})")],
        "servico string, sentido string, start_pt string, end_pt string")
    path = [a, a, (-22.92, -43.18), (-22.93, -43.17), b, b]
    pings = [("v1", T0 + dt.timedelta(minutes=5 * i), lat, lon, "100") for i, (lat, lon) in enumerate(path)]
    df = spark.createDataFrame(pings, "id_veiculo string, timestamp_gps timestamp_ntz, latitude double, "
                                      "longitude double, servico string")
    out = reconstruct_trips(df, plan).collect()
    assert [(r.sentido, r.datetime_partida, r.datetime_chegada, r.tempo_viagem, r.id_viagem) for r in out] == [
        ("I", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=20), 15, "v1-100-I-20240101000500")]


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_exact_median_matches_numpy(spark, accuracy):
    # Made-up values: one large group (to exceed a small sketch), small odd and even groups.
    rnd = random.Random(2)
    rows = [("big", rnd.gauss(0, 1)) for _ in range(3001)] + [("odd", v) for v in (5.0, 1.0, 3.0)] \
        + [("even", v) for v in (4.0, 1.0, 3.0, 2.0)] + [("dup", 7.0)] * 5 + [("nul", None)]
    from vitrine.operators.aggregates import exact_median
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.mediana for r in exact_median(df, ["g"], "v", accuracy=accuracy).collect()}
    import statistics
    want = {g: statistics.median([v for h, v in rows if h == g and v is not None])
            for g in {"big", "odd", "even", "dup"}}
    assert got.keys() == want.keys()
    for g in want:
        assert math.isclose(got[g], want[g], abs_tol=1e-12)


def test_instant_of_date_and_time_text(spark):
    from vitrine.functions.clock import instant
    # Made-up times: padded, one-digit hour, and one too large to be a time of day.
    rows = [(dt.date(2024, 1, 1), "09:10:00"), (dt.date(2024, 1, 1), "9:10:00"),
            (dt.date(2024, 1, 1), "99999999999:00:00")]
    got = [r[0] for r in spark.createDataFrame(rows, "d date, h string").select(instant("d", "h")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 9, 10), dt.datetime(2024, 1, 1, 9, 10), None]


def test_the_text_of_an_instant_is_read_once(spark):
    from vitrine.functions.clock import instant
    assert str(instant("d", "h")).count("split") == 1
