"""Flood events against a comparison of all pairs."""

import datetime as dt

import numpy as np
import pytest

from tests.compare import duck
from vitrine.analytics import floods


def _all_pairs(rows):
    """{id: (group, core)} from the distances between all incidents."""
    ids = np.array([r[0] for r in rows])
    lat, lon = (np.radians(np.array([r[i] for r in rows], float)) for i in (1, 2))
    t = np.array([r[3] for r in rows], "datetime64[us]").astype(np.int64)
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    metres = 2 * 6_371_000 * np.arcsin(np.sqrt(h))
    near = (metres <= 3000) & (abs(t[:, None] - t) <= 24 * 3600 * 10**6)
    core = near.sum(axis=1) >= 3
    found = {}
    for first in np.argsort(ids):
        if core[first] and ids[first] not in found:
            reached = [first]
            while reached:
                i = reached.pop()
                if ids[i] not in found:
                    found[ids[i]] = (ids[first], True)
                    reached += list(np.flatnonzero(near[i] & core))
    for i in np.flatnonzero(~core):
        around = np.flatnonzero(near[i] & core)
        if len(around):
            found[ids[i]] = (found[ids[min(around, key=lambda j: (round(metres[i, j], 6), ids[j]))]][0], False)
    return found


def _events(df):
    return {r.id_evento: (r.id_grupo, r.nucleo) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_table(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = duck(folder).sql("""
        SELECT id_evento, latitude, longitude, data_inicio FROM (SELECT *, row_number() OVER (PARTITION BY id_evento
          ORDER BY data_atualizacao DESC) AS rn FROM ocorrencia) WHERE rn = 1 AND descricao IN ('Alagamento', 'Bolsão d''água')
          AND latitude IS NOT NULL AND longitude IS NOT NULL AND data_inicio IS NOT NULL""").fetchall()
    assert _events(floods.flood_clusters(spark, folder)) == _all_pairs(rows)


def test_dense_and_sparse_places(spark):
    """Made-up incidents: crowded and lonely ones, near the equator and far from it, some at one place and time."""
    random, rows = np.random.default_rng(8), []
    for base in (0.0, -22.9, 64.0):
        for size, spread, hours in ((60, 0.1, 80), (60, 0.03, 30), (5, 0.0, 1)):
            centre = base + random.uniform(-0.3, 0.3)
            for lat, lon, hour in zip(*random.normal(0, 1, (2, size)) * spread, random.uniform(0, hours, size)):
                rows.append((f"e{random.integers(1 << 40)}", float(centre + lat), float(lon - 43), dt.datetime(2023, 1, 1) + dt.timedelta(hours=float(hour))))
    df = spark.createDataFrame(rows, "id_evento string, latitude double, longitude double, data_inicio timestamp_ntz")
    assert _events(floods.flood_events(df)) == _all_pairs(rows)
    assert floods.flood_events(df.limit(0)).count() == 0
