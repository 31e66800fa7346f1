"""Key index, fingerprints of versions and overlapping trips. All rows are made up for the tests."""

import datetime as dt
import glob
import random
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from vitrine.analytics import trips
from vitrine.plans import schedules
from vitrine.sinks import fingerprints, key_index
from vitrine.sinks import targets as sinks
from vitrine.sinks.key_index import published_keys
from vitrine.sinks.targets import BUCKET, Target

SCHEMA = "k string, d date, v string"


@pytest.fixture
def table(spark, tmp_path):
    return Target(str(tmp_path / "target"), "d", "month", key="k")


def frame(spark, *rows):
    """Rows of (key, month of 2024, value)."""
    return spark.createDataFrame([(k, month and dt.date(2024, month, 5), v) for k, month, v in rows], SCHEMA)


def index(spark, table):
    return sorted(((row.k, row[BUCKET] and row[BUCKET].month) for row in published_keys(spark, table, frame(spark).schema).collect()), key=str)


def held(spark, table):
    return sorted({(row.k, row.d and row.d.month) for row in table.read(spark, frame(spark).schema).collect() if row.k is not None}, key=str)


def test_index_follows_every_write(spark, table):
    sinks.replace(table, frame(spark, ("a", 1, "x"), ("b", 1, "x"), ("c", 2, "x"), (None, 2, "x"), ("d", None, "x")))
    assert index(spark, table) == held(spark, table) == [("a", 1), ("b", 1), ("c", 2), ("d", None)]
    sinks.upsert(spark, table, frame(spark, ("c", 3, "moved"), ("e", 3, "new"), ("d", 1, "moved"), (None, 1, "y")))
    assert index(spark, table) == held(spark, table) == [("a", 1), ("b", 1), ("c", 3), ("d", 1), ("e", 3)]
    sinks.append(table, frame(spark, ("f", 2, "x")))
    sinks.overwrite_buckets(table, frame(spark, ("g", 3, "x")))
    assert index(spark, table) == held(spark, table) == [("a", 1), ("b", 1), ("d", 1), ("f", 2), ("g", 3)]
    sinks.replace(table, frame(spark, ("h", 4, "x")))
    assert index(spark, table) == held(spark, table) == [("h", 4)]


def test_upsert_reads_only_the_months_of_its_keys(spark, table):
    sinks.replace(table, frame(spark, ("a", 1, "x"), ("b", 2, "x"), ("c", 3, "x")))
    sinks.upsert(spark, table, frame(spark, ("b", 2, "y")))
    for path in glob.glob(f"{table.path}/{BUCKET}=2024-01-01/part-*"):
        with open(path, "wb") as file:
            file.write(b"deliberately corrupted, so reading it fails")
    sinks.upsert(spark, table, frame(spark, ("b", 3, "z"), ("n", 3, "z")))
    rest = table.read_bucketed(spark, frame(spark).schema).where(F.col(BUCKET) > "2024-01-31")
    assert sorted((row.k, row.d.month, row.v) for row in rest.collect()) == [("b", 3, "z"), ("c", 3, "x"), ("n", 3, "z")]


def test_index_is_mended_after_a_stop(spark, table, monkeypatch):
    sinks.replace(table, frame(spark, ("a", 1, "x"), ("b", 2, "x")))
    index(spark, table)
    whole = key_index._copy_keys

    def stop(*_):
        raise RuntimeError("stopped between target and index")

    monkeypatch.setattr(key_index, "_copy_keys", stop)
    with pytest.raises(RuntimeError):
        sinks.upsert(spark, table, frame(spark, ("a", 3, "x"), ("c", 2, "x")))
    monkeypatch.setattr(key_index, "_copy_keys", whole)
    assert index(spark, table) == held(spark, table) == [("a", 3), ("b", 2), ("c", 2)]


def test_changes_between_versions(spark, tmp_path):
    rows = [(f"k{i}", 1 + i % 6, "x") for i in range(200)]
    new = [("k0", 1, "other"), ("k1", 3, "x"), ("k2", 3, None), *rows[3:199], ("added", 6, "x")]
    old_table, new_table = (Target(str(tmp_path / name), "d", "month", key="k") for name in ("old", "new"))
    schema = frame(spark).schema
    for table, content in ((old_table, rows), (new_table, new[::-1])):
        sinks.replace(table, frame(spark, *content))
        fingerprints.store_fingerprint(spark, table, schema)

    def changes(one, other):
        return sorted((row.k, row.mudanca, row.colunas) for row in fingerprints.changes_between(spark, one, other, schema).collect())

    same = [("k0", "alterado", ["v"]), ("k1", "alterado", ["d"]), ("k2", "alterado", ["v"])]
    assert changes(old_table, new_table) == [("added", "incluido", None), *same[:2], ("k199", "removido", None), same[2]]
    assert changes(new_table, old_table) == [("added", "removido", None), *same[:2], ("k199", "incluido", None), same[2]]
    assert changes(old_table, old_table) == []
    for month in ("04", "05"):  # nothing changed there, so these files may not be read
        for path in glob.glob(f"{new_table.path}/{BUCKET}=2024-{month}-01/part-*"):
            with open(path, "wb") as file:
                file.write(b"deliberately corrupted, so reading it fails")
    assert len(changes(old_table, new_table)) == 5


def test_fingerprints_tell_nulls_and_repeats_apart(spark, table):
    def lines(*rows):
        return spark_rows(fingerprints.fingerprint(table, table.with_bucket(frame(spark, *rows))))
    assert lines(("a", 1, None), ("a", 1, "x")) == lines(("a", 1, "x"), ("a", 1, None))
    assert lines(("a", 1, "x")) != lines(("a", 1, "x"), ("a", 1, "x"), ("a", 1, "x"))
    mixed = spark.createDataFrame([("a", None, "x"), ("a", "x", None)], "k string, v string, w string").withColumn(BUCKET, F.lit(None).cast("date"))
    one, other = (spark_rows(fingerprints.fingerprint(table, mixed.where(side))) for side in ("v IS NULL", "w IS NULL"))
    assert one != other


def test_ticket_versions_of_the_source(spark, sf001):
    old = schedules.publish_tickets_upsert(spark, sf001, schedules.RUN_CLOCKS[:-1])
    new = schedules.publish_tickets_upsert(spark, sf001)
    before, after = ({row.id_chamado: row.asDict() for row in df.collect()} for df in (old, new))
    want = {}
    for key in before.keys() | after.keys():
        if key not in before or key not in after:
            want[key] = ("removido" if key in before else "incluido", None)
        elif differs := [name for name in new.columns if before[key][name] != after[key][name]]:
            want[key] = ("alterado", differs)
    got = schedules.compare_ticket_publications(spark, sf001).collect()
    assert {row.id_chamado: (row.mudanca, row.colunas) for row in got} == want and len(got) == len(want) > 0


def test_index_of_the_publications(spark, sf001):
    got = schedules.index_published_keys(spark, sf001)
    assert got.columns == ["alvo", "chave", "mes"]
    want = {(name, row[0], row[1] and row[1].replace(day=1)) for name, publish, key in (
        ("tickets", schedules.publish_tickets_upsert, "id_chamado"), ("incidents_upsert", schedules.publish_incidents_upsert, "id_evento"),
        ("rain_readings", schedules.publish_rain_readings, "primary_key"), ("satellite_cells", schedules.publish_satellite_cells, "primary_key"))
        for row in publish(spark, sf001).select(key, "data_particao").collect()}
    rows = [tuple(row) for row in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_publications_of_the_index_run_side_by_side(spark, sf001, monkeypatch):
    """Made-up loads that go on only once all four have begun."""
    begun = threading.Barrier(4)

    def load(spark, src_dir, root, clock):
        begun.wait(timeout=60)
        return spark.range(0)

    for name in ("tickets", "incidents_upsert", "rain_readings", "satellite_cells"):
        monkeypatch.setattr(schedules.pub, name, load)
    monkeypatch.setattr(schedules, "published_keys", lambda spark, target, schema: spark.createDataFrame([("k", None)], f"{target.key} string, particao date"))
    assert {row.alvo for row in schedules.index_published_keys(spark, sf001).collect()} == {"tickets", "incidents_upsert", "rain_readings", "satellite_cells"}


def test_overlapping_trips(spark, sf001):
    assert_same(trips.overlapping_vehicle_trips(spark, sf001), sf001, trips.OVERLAPPING_TRIPS_SQL)
    rng, day = random.Random(6), dt.datetime(2023, 1, 1)
    rows = []
    for i in range(300):
        start = day + dt.timedelta(minutes=rng.randrange(0, 3000, 15))
        rows.append((f"v{i % 3}", f"t{i}", start, start + dt.timedelta(minutes=rng.randrange(0, 400, 15))))
    got = Counter((r.id_viagem_a, r.id_viagem_b, r.minutos) for r in trips.overlaps(spark.createDataFrame(
        rows, "id_veiculo string, id_viagem string, datetime_partida timestamp_ntz, datetime_chegada timestamp_ntz")).collect())
    want = Counter((a[1], b[1], (min(a[3], b[3]) - max(a[2], b[2])).total_seconds() / 60)
                   for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3])
    assert got == want and want
