"""Rows that once gave wrong results: each test builds the few rows it needs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.__main__ import main
from vitrine.analytics import conformity, schools, tickets
from vitrine.analytics.quality import MissingPublishedColumn
from vitrine.functions.clock import time_of_day_seconds
from vitrine.functions.geo import wkt_ok
from vitrine.operators.aggregates import exact_median
from vitrine.operators.dedupe import dedupe_by_composite_key
from vitrine.plans import loads, publications, schedules
from vitrine.plans.dictionary import PUBLICATIONS
from vitrine.session import new_run_folder
from vitrine.sinks import targets as sinks
from vitrine.sinks.targets import Target
from vitrine.sources.tables import read_source
from vitrine.streaming import jobs
from vitrine.streaming.runner import drain, read_arrivals

DAY = dt.datetime(2023, 1, 1)


def test_long_deadlines_give_a_date(spark):
    rows = [("a", "H", 2_000_000), ("b", "D", 400_000), ("c", "D", 10**17), ("d", "H", -30), ("e", "H", None)]
    frame = spark.createDataFrame([(i, "F", u, n, None, DAY, None) for i, u, n in rows],
                                  "id_chamado string, prazo_tipo string, prazo_unidade string, tempo_prazo long, "
                                  "data_real_diagnostico timestamp_ntz, data_inicio timestamp_ntz, data_fim timestamp_ntz")
    got = {r.id_chamado: r.data_alvo_finalizacao for r in tickets.deadlines(frame).collect()}
    assert got == {"a": DAY + dt.timedelta(hours=2_000_000), "b": DAY + dt.timedelta(days=400_000), "c": None,
                   "d": DAY - dt.timedelta(hours=30), "e": None}


def test_unreadable_times_are_null(spark):
    rows = spark.createDataFrame([("9:10:00",), ("14:30",), ("xx:00:00",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(time_of_day_seconds("t")).collect()] == [33000.0, None, None, None, None]


@pytest.mark.parametrize("text,ok", [
    ("POLYGON ((0 0, 1 0, 1 1, 0 0), (0 0, 2 0, 2 2, 0 0))", True), ("POLYGON((0 0, 1 0, 1 1, 0 1))", False),
    ("\tPOINT\n(-43.2\t-22.9)", True), ("MULTIPOINT((1 2), (3 4))", True), ("MULTIPOINT(1 2, 3 4)", True),
    ("MULTILINESTRING((1 2, 3 4), (5 6, 7 8))", True), ("multipolygon(((0 0,1 0,1 1,0 0)),((0 0,1 0,1 1,0 0)))", True),
    ("PO INT(1 2)", False), ("POLYGON(0 0, 1 0, 1 1, 0 0)", False), ("", False), ("LINESTRING(1 2, 3 4", False)])
def test_well_known_text(spark, text, ok):
    assert spark.createDataFrame([(text,)], "g string").select(wkt_ok("g")).first()[0] is ok


def test_median_with_ties_and_null_groups(spark):
    rows = [("a", v) for v in [1.0] * 50 + [2.0] * 50] + [(None, 4.0), (None, 6.0), (None, None), ("b", None)]
    assert dict(map(tuple, exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect())) == {"a": 1.5, None: 5.0}


def test_composite_keys_with_null_parts_stay_apart(spark):
    rows = spark.createDataFrame([("a", None, 1), (None, "a", 2), ("a_b", "c", 3), ("a", "b_c", 4), ("a", "b_c", 5)], "x string, y string, v int")
    assert sorted(r.v for r in dedupe_by_composite_key(rows, ["x", "y"], ["v"]).collect()) == [1, 2, 3, 5]


def test_new_source_columns_stay_unpublished(spark):
    target = Target(f"{new_run_folder(spark, 'test')}/t", "d", "month", key="k")
    first = spark.createDataFrame([("a", dt.date(2023, 1, 1))], "k string, d date")
    later = spark.createDataFrame([("b", dt.date(2023, 1, 5), "secret")], "k string, d date, cpf string")
    for load in (loads.load_closed_day_upsert, loads.load_closed_day_append):
        load(spark, first, target, dt.date(2023, 1, 3), full_refresh=True)
        load(spark, later, target, dt.date(2023, 1, 9))
        assert spark.read.parquet(target.path).columns == ["k", "d", "particao"] and target.read(spark).count() == 2


def test_trips_past_midnight_are_rebuilt(spark):
    plan = spark.createDataFrame([("1", "I", "POINT(-43.0 -22.0)", "POINT(-43.1 -22.0)")], "servico string, sentido string, start_pt string, end_pt string")
    for start in (dt.datetime(2023, 1, 1, 12), dt.datetime(2023, 1, 1, 23, 45)):
        steps = [(0, -43.0), (5, -43.05), (30, -43.1), (31, -43.1)]
        pings = spark.createDataFrame([("v", "1", start + dt.timedelta(minutes=m), -22.0, lon) for m, lon in steps],
                                      "id_veiculo string, servico string, timestamp_gps timestamp_ntz, latitude double, longitude double")
        assert [(r.datetime_partida, r.tempo_viagem) for r in conformity.reconstruct_trips(pings, plan).collect()] == [(start, 30)]


def test_masked_movements_hold_no_original(spark, sf001):
    raw = read_source(spark, sf001, "movimentacao_aluno")
    published = schedules.publish_masked_movements(spark, sf001)
    assert published.columns == raw.columns and published.count() == schedules.publish_student_movements_append(spark, sf001).count()
    for column in ("nome", "cpf", "matricula"):
        assert published.select(column).where(F.col(column).isNotNull()).join(raw.select(column), column, "left_semi").isEmpty()


def stopping(monkeypatch, name):
    """Let the next call of a sink function fail, as if the job had been stopped there."""
    real, calls = getattr(sinks, name), []

    def once(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(sinks, name, once)


def test_streams_stopped_before_their_counts_catch_up(spark, monkeypatch):
    root = new_run_folder(spark, "test")
    gps = "servico string, timestamp_gps timestamp_ntz, timestamp_captura timestamp_ntz, id_veiculo string"
    event = "id_evento string, data_inicio timestamp_ntz, data_atualizacao timestamp_ntz, descricao string, status string"
    at = lambda hours: DAY + dt.timedelta(hours=hours)

    def fleet():
        jobs.fleet_per_window(spark, read_arrivals(spark, f"{root}/gps", spark.createDataFrame([], gps).schema),
                              Target(f"{root}/seen", "inicio_janela", "day"), Target(f"{root}/fleet", "inicio_janela", "day"), f"{root}/_fleet")

    def latency():
        jobs.latency_by_capture_hour(spark, read_arrivals(spark, f"{root}/gps", spark.createDataFrame([], gps).schema),
                                     Target(f"{root}/delay", "hora_captura", "day", key="hora_captura"), f"{root}/_delay")

    def incidents():
        jobs.hourly_from_state(spark, read_arrivals(spark, f"{root}/events", spark.createDataFrame([], event).schema),
                               Target(f"{root}/state", "data_inicio", "month", key="id_evento"), Target(f"{root}/hourly", "hora", "day"),
                               ["data_atualizacao"], jobs.incident_hour, jobs.incident_hourly_counts, f"{root}/_events")

    def drop(rows, schema, folder):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{folder}")

    drop([("1", at(1), at(30), "a")], gps, "gps")
    drop([("e", at(1), at(1), "x", "Aberto"), ("f", at(1), at(1), "x", "Aberto")], event, "events")
    for job in (fleet, latency, incidents):
        job()
    drop([("1", at(1), at(2), "b"), ("1", at(1), at(30), "b")], gps, "gps")  # one of them arrived a day earlier
    drop([("e", at(50), at(2), "x", "Aberto")], event, "events")
    for job in (fleet, latency, incidents):
        with monkeypatch.context() as patch:
            stopping(patch, "rewrite_buckets")
            with pytest.raises(Exception, match="stopped"):
                job()
            job()
    assert [r.veiculos for r in spark.read.parquet(f"{root}/fleet").collect()] == [2]
    assert sorted((r.hora_captura, r.pings) for r in spark.read.parquet(f"{root}/delay").collect()) == [(at(2), 1), (at(30), 2)]
    assert sorted((r.hora, r.ocorrencias) for r in spark.read.parquet(f"{root}/hourly").collect()) == [(at(1), 1), (at(50), 1)]


def test_first_loads_publish_listed_columns_only(spark, sf001, tmp_path):
    rain = read_source(spark, sf001, "leitura_chuva")
    clock = dt.datetime(2023, 4, 1, 6)
    rain.withColumn("cpf", F.lit("1")).write.parquet(f"{tmp_path}/more/leitura_chuva.parquet")
    publications.rain_readings(spark, f"{tmp_path}/more", f"{tmp_path}/open", clock)
    published = publications.targets(f"{tmp_path}/open")["rain_readings"].read(spark)
    assert published.columns == rain.columns and published.count() > 0
    rain.drop("horario").write.parquet(f"{tmp_path}/less/leitura_chuva.parquet")
    with pytest.raises(MissingPublishedColumn, match="horario"):
        publications.rain_readings(spark, f"{tmp_path}/less", f"{tmp_path}/open-2", clock)


def test_plan_load_stops_at_malformed_shapes_if_asked(spark, sf001, tmp_path):
    plan = read_source(spark, sf001, "viagem_planejada").limit(5)
    plan.withColumn("start_pt", F.lit("PONT(1 2)")).write.parquet(f"{tmp_path}/raw/viagem_planejada.parquet")
    load = ["publish", "planned_trips", "--source", f"{tmp_path}/raw", "--root", f"{tmp_path}/open", "--end", "2023-03-31"]
    with pytest.raises(ValueError):
        main([*load, "--require-valid-geometry"])
    assert not publications.targets(f"{tmp_path}/open")["planned_trips"].exists(spark)
    main(load)
    assert publications.targets(f"{tmp_path}/open")["planned_trips"].exists(spark)


def test_dictionary_describes_every_published_column(spark, sf001):
    rows = schedules.describe_publications(spark, sf001).collect()
    assert len({r.alvo for r in rows}) == 14 and len({(r.alvo, r.coluna) for r in rows}) == len(rows)
    for name in {r.alvo for r in rows}:
        own = [r for r in rows if r.alvo == name]
        assert [f"{r.coluna} {r.tipo}" for r in own] == list(PUBLICATIONS[name].columns)
        assert len({r.descricao_tabela for r in own}) == 1 and all(r.descricao_tabela and r.descricao for r in own)


def test_detours_leave_the_route(spark):
    # Positions on the route, 300 m beside it (a parallel street) and 30 m beside it (an inexact position).
    route = spark.createDataFrame([("s", DAY.date(), "LINESTRING(-43.0 -22.9, -43.1 -22.9)")], "shape_id string, data_shape date, shape string")
    pings = spark.createDataFrame([(1, "s", -22.9, -43.05), (2, "s", -22.9027, -43.05), (3, "s", -22.90027, -43.05)],
                                  "n int, shape_id string, latitude double, longitude double")
    found = conformity.on_route(pings, conformity.route_segments(route), conformity.ROUTE_BUFFER_M, key=["n"]).collect()
    assert {r.n: r.na_rota for r in found} == {1: True, 2: False, 3: True}


def test_files_that_have_arrived_are_merged_at_once(spark):
    root, sizes = new_run_folder(spark, "test"), []
    spark.range(0, 40, 1, 5).write.parquet(f"{root}/arrivals")
    for start in (0, 40):
        if start:
            spark.range(40, 60, 1, 3).write.mode("append").parquet(f"{root}/arrivals")
        drain(read_arrivals(spark, f"{root}/arrivals", spark.range(0).schema),
              lambda batch, _: sizes.append(batch.count()), f"{root}/_progress")
    assert sizes == [40, 20]
