"""Queries without a check SQL statement, checked by brute force or by properties."""

import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from tests.compare import duck
from vitrine.analytics import conformity, incidents, quality, rain, schools, tickets, trips
from vitrine.plans import schedules
from vitrine.sources.tables import SOURCE_TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def frame(folder, table):
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


def test_profile_null_rates(spark, folder):
    got = {(r.tabela, r.coluna): (r.linhas, r.nulos)
           for r in quality.profile_null_rates(spark, folder).collect()}
    want = {}
    for t in SOURCE_TABLES:
        df = frame(folder, t)
        for c in df.columns:
            want[(t, c)] = (len(df), int(df[c].isna().sum()))
    assert got == want


def _rank_ok(values, answer, q, n):
    values = np.sort(np.asarray(values))
    exact = math.ceil(q * n)
    lo, hi = np.searchsorted(values, answer, "left") + 1, np.searchsorted(values, answer, "right")
    return lo <= exact + 0.01 * n and hi >= exact - 0.01 * n


def test_rain_quantiles_within_rank_tolerance(spark, folder):
    kept = duck(folder).sql("""
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY primary_key
          ORDER BY data_carga DESC, acumulado_chuva_15_min DESC NULLS LAST) AS rn FROM leitura_chuva)
        WHERE rn = 1 AND acumulado_chuva_15_min > 0""").df()
    out = rain.rain_quantiles_approx(spark, folder).collect()
    assert len(out) == kept.id_estacao.nunique()
    for r in out:
        vals = kept[kept.id_estacao == r.id_estacao].acumulado_chuva_15_min.values
        assert r.positivas == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, len(vals))


def test_masking(spark, folder):
    src = frame(folder, "movimentacao_aluno")
    out = schools.mask_student_columns(spark, folder).toPandas()
    assert len(out) == len(src)
    for m in out.matricula.dropna():
        assert len(m) >= 5 and set(m[4:]) == {"9"}
    assert all(set(n) == {"X"} for n in out.nome.dropna())
    assert all(set(c) == {"9"} for c in out.cpf.dropna())
    assert out.nome.isna().sum() == src.nome.isna().sum()
    assert sorted(out.id_aluno) == sorted(src.id_aluno)
    assert not set(src.cpf.dropna()) & set(out.cpf.dropna())


def _norm(s):
    return None if s is None or (isinstance(s, float) and math.isnan(s)) else \
        unicodedata.normalize("NFC", s.strip()).lower()


def _latest(df, key, order):
    return df.sort_values(order).groupby(key, as_index=False).tail(1)


def test_ticket_top_subtypes(spark, folder):
    cur = _latest(frame(folder, "chamado"), "id_chamado", ["data_extracao"])
    cur = cur[cur.data_inicio.notna()].copy()
    cur["mes"] = cur.data_inicio.dt.to_period("M").dt.start_time.dt.date
    cur["sub"] = [_norm(s) for s in cur.subtipo]
    want = {}
    for mes, g in cur.groupby("mes"):
        counts = g.groupby(g["sub"].fillna("￿")).size().reset_index(name="n")
        counts = counts.sort_values(["n", "sub"], ascending=[False, True]).head(5)
        for i, (s, n) in enumerate(zip(counts["sub"], counts["n"]), start=1):
            want[(mes, i)] = (None if s == "￿" else s, n)
    got = {(r.mes, r.posicao): (r.subtipo, r.chamados)
           for r in tickets.ticket_top_subtypes(spark, folder).collect()}
    assert got == want


def test_incidents_by_neighbourhood(spark, folder):
    cur = _latest(frame(folder, "ocorrencia"), "id_evento", ["data_atualizacao"]).copy()
    cur["b"] = [_norm(b) for b in cur.bairro]
    want = {}
    for (b, g), grp in cur.groupby([cur.b.fillna("￿"), cur.gravidade.fillna("￿")]):
        key = (None if b == "￿" else b, None if g == "￿" else g)
        want[key] = (len(grp), int((grp.status == "Aberto").sum()))
    got = {(r.bairro, r.gravidade): (r.ocorrencias, r.abertas)
           for r in incidents.incidents_by_neighbourhood(spark, folder).collect()}
    assert got == want


def test_movement_sequence_latest_type(spark, folder):
    src = frame(folder, "movimentacao_aluno").drop_duplicates()
    for r in schools.movement_sequence(spark, folder).collect():
        mine = src[src.id_aluno == r.id_aluno]
        last = mine[mine.data_movimentacao == mine.data_movimentacao.max()]
        assert r.ultimo_tipo in set(last.tipo_movimentacao)


def _rows(df):
    return {tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v for v in row)
            for row in df.itertuples(index=False)}


def test_dedupe_keeps_one_unchanged_row_per_key(spark, folder):
    src = frame(folder, "leitura_chuva")
    out = rain.dedupe_rain_readings(spark, folder).toPandas()
    assert out.primary_key.is_unique and set(out.primary_key) == set(src.primary_key)
    src_rows = _rows(src[out.columns].astype(object).where(src[out.columns].notna(), None))
    out_rows = _rows(out.astype(object).where(out.notna(), None))
    assert out_rows <= {tuple(pd.Timestamp(v) if isinstance(v, pd.Timestamp) else v for v in r)
                        for r in src_rows}


def test_trips_latest_version_rows_come_from_source(spark, folder):
    src = frame(folder, "viagem_completa")
    out = trips.trips_latest_version(spark, folder).toPandas()
    assert out.id_viagem.is_unique
    best = src.groupby("id_viagem").datetime_processamento.max()
    assert (out.set_index("id_viagem").datetime_processamento == best.loc[out.id_viagem].values).all()


def test_weather_publication(spark, folder):
    out = schedules.publish_weather_readings(spark, folder).toPandas()
    keyed = out[out.data_hora.notna()]
    assert not keyed.duplicated(["id_estacao", "data_hora"]).any()
    typed = duck(folder).sql(f"SELECT DISTINCT * FROM ({__import__('vitrine.analytics.weather', fromlist=['x']).CONFORM_WEATHER_SQL})").df()
    assert len(keyed) == len(typed[typed.data_hora.notna()].drop_duplicates(["id_estacao", "data_hora"]))
    assert len(out[out.data_hora.isna()]) == len(typed[typed.data_hora.isna()])


def test_validate_source_schema_reports_withheld_columns(spark, folder):
    rows = schedules.validate_source_schema(spark, folder).collect()
    states = {(r.alvo, r.coluna): r.situacao for r in rows}
    assert states[("tickets", "descricao")] == "retida"
    assert states[("bus_gps", "status")] == "retida"
    assert states[("completed_trips", "servico")] == "renomeada"
    assert states[("completed_trips", "datetime_processamento")] == "nova_na_fonte"
    assert states[("weather_readings", "precipitacao")] == "convertida" and states[("weather_readings", "data_particao")] == "calculada"
    assert all(s in ("ok", "renomeada", "convertida", "calculada", "retida", "nova_na_fonte") for s in states.values())


def test_station_snapshot_carries_descriptions(spark, folder):
    from vitrine.plans.dictionary import PUBLICATIONS
    out = schedules.publish_station_snapshot(spark, folder)
    src = frame(folder, "estacao")
    assert out.count() == len(src) and out.columns == list(src.columns)
    for f in out.schema.fields:
        assert f.metadata.get("comment") == PUBLICATIONS["stations"].comments[f.name]
    table = [t for t in spark.catalog.listTables() if t.name.startswith("estacoes_")]
    assert table and all(t.description == PUBLICATIONS["stations"].description for t in table)


def test_reconstructed_trips_recover_published_ones(spark, sf001):
    """Held-out check: rebuilt trips against the upstream trip table they imitate."""
    from pyspark.sql import functions as F
    from vitrine.analytics.conformity import reconstruct_trips_from_gps
    from vitrine.sources.tables import read_source
    rebuilt = reconstruct_trips_from_gps(spark, sf001).alias("r")
    published = trips.latest_trips(read_source(spark, sf001, "viagem_completa")).where(
        F.col("datetime_chegada").isNotNull()).alias("p")
    same = ((F.col("r.id_veiculo") == F.col("p.id_veiculo")) & (F.col("r.sentido") == F.col("p.sentido"))
            & (F.abs(F.unix_timestamp("r.datetime_partida") - F.unix_timestamp("p.datetime_partida")) <= 180))
    recall = published.join(rebuilt, same, "left_semi").count() / published.count()
    precision = rebuilt.join(published, same, "left_semi").count() / rebuilt.count()
    assert recall >= 0.75 and precision >= 0.85, (recall, precision)


def test_route_conformity_matches_brute_force(spark, sf001):
    import re
    from vitrine.analytics.conformity import trip_route_conformity
    trips_df = _latest(frame(sf001, "viagem_completa").drop_duplicates(), "id_viagem", ["datetime_processamento"])
    trips_df = trips_df[trips_df.datetime_chegada.notna() & (trips_df.datetime_chegada >= trips_df.datetime_partida)]
    gps = frame(sf001, "posicao_gps")
    gps = gps[gps.latitude.notna() & gps.longitude.notna() & ~((gps.latitude == 0) & (gps.longitude == 0))]
    gps = gps.sort_values(["latitude", "longitude"]).drop_duplicates(["id_veiculo", "timestamp_gps"])
    plan = frame(sf001, "viagem_planejada")
    num = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
    pos = rf"\s*{num}\s+{num}\s*"
    line_re = re.compile(rf"(?i)^\s*LINESTRING\s*\({pos}(?:,{pos})+\)\s*$")
    shapes = {}
    for r in plan.sort_values("data_shape").itertuples():
        if isinstance(r.shape, str) and line_re.match(r.shape):
            pts = [tuple(map(float, p.split())) for p in r.shape[r.shape.index("(") + 1:-1].split(",")]
            if all(-180 <= lon <= 180 and -90 <= lat <= 90 for lon, lat in pts):
                shapes[r.shape_id] = np.array([(lat, lon) for lon, lat in pts])
    want = {}
    for t in trips_df.itertuples():
        mine = gps[(gps.id_veiculo == t.id_veiculo) & (gps.timestamp_gps >= t.datetime_partida)
                   & (gps.timestamp_gps <= t.datetime_chegada)]
        # a ping belongs to the latest trip of its vehicle that started before it
        later = trips_df[(trips_df.id_veiculo == t.id_veiculo) & (trips_df.datetime_partida > t.datetime_partida)]
        for o in later.itertuples():
            mine = mine[mine.timestamp_gps < o.datetime_partida]
        hits = None
        if t.shape_id in shapes and len(mine):
            a, b = shapes[t.shape_id][:-1], shapes[t.shape_id][1:]
            lat, lon = mine.latitude.values[:, None], mine.longitude.values[:, None]
            kx = 111320.0 * np.cos(np.radians(lat))
            ax, ay = (a[:, 1] - lon) * kx, (a[:, 0] - lat) * 110540.0
            bx, by = (b[:, 1] - lon) * kx, (b[:, 0] - lat) * 110540.0
            dx, dy = bx - ax, by - ay
            l2 = dx * dx + dy * dy
            tt = np.where(l2 > 0, np.clip(-(ax * dx + ay * dy) / np.where(l2 > 0, l2, 1), 0, 1), 0)
            d = np.hypot(ax + tt * dx, ay + tt * dy).min(axis=1)
            hits = int((d <= conformity.ROUTE_BUFFER_M).sum())
        want[t.id_viagem] = (len(mine), hits)
    got = {r.id_viagem: (r.sinais, r.sinais_na_rota) for r in trip_route_conformity(spark, sf001).collect()}
    assert got == want
