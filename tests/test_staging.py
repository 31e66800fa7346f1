"""Merges of arriving rows read what they need and leave nothing behind but their targets."""

import datetime as dt
import os

import pytest

from vitrine import session
from vitrine.session import new_run_folder
from vitrine.sinks import targets as sinks
from vitrine.sinks.targets import Target
from vitrine.streaming import jobs
from vitrine.streaming.runner import read_arrivals

COLUMNS = "id string, dia date, versao int"


def day(number):
    return dt.date(2023, 1 + number // 28, 1 + number % 28)


def files_besides(folder, *kept):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if not at.startswith(kept)}


@pytest.fixture
def work_folder(spark, tmp_path, monkeypatch):
    """A work folder that nothing else writes to."""
    usual = session.shared_folder(spark)
    monkeypatch.setattr(session, "shared_folder", lambda _spark: str(tmp_path))
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    yield str(tmp_path)
    spark.sparkContext.setCheckpointDir(usual)


def test_merges_leave_only_their_target(spark, work_folder):
    root = new_run_folder(spark, "merge-test")
    target = Target(f"{root}/estado", "dia", "month", key="id")
    first = spark.createDataFrame([("a", day(0), 1), ("b", day(1), 5), ("c", day(40), 1)], COLUMNS)
    second = spark.createDataFrame([("a", day(50), 2), ("b", day(2), 4), ("d", day(3), 1)], COLUMNS)
    for batch in (first, second, second):
        sinks.keep_newest(spark, target, batch, ["versao"])
    assert {tuple(row) for row in target.read(spark).collect()} == {("a", day(50), 2), ("b", day(1), 5), ("c", day(40), 1), ("d", day(3), 1)}
    assert files_besides(work_folder, root) == set()
    sinks.upsert(spark, target, spark.createDataFrame([("c", day(0), 0)], COLUMNS))
    assert {tuple(row) for row in target.read(spark).collect()} == {("a", day(50), 2), ("b", day(1), 5), ("c", day(0), 0), ("d", day(3), 1)}


def test_resent_rows_are_looked_for_among_equal_times(spark):
    """Rows of a day that arrived at other times can't equal those of the batch and are not compared with them."""
    columns = "id string, dia date, chegada timestamp_ntz"
    rows = [("a", day(0), dt.datetime(2023, 1, 1, hour)) for hour in range(6)] + [("a", day(0), None), (None, None, None)]
    root = new_run_folder(spark, "resent-test")
    target = Target(f"{root}/linhas", "dia", "day")
    for batch in (rows[:4], rows[3:], rows[2:] + rows[:1]):
        arrived = spark.createDataFrame(batch, columns)
        arrived.write.mode("append").parquet(f"{root}/chegadas")
        jobs.ingest_distinct(spark, read_arrivals(spark, f"{root}/chegadas", arrived.schema), target, f"{root}/_progress")
    assert sorted(map(str, target.read(spark).collect())) == sorted(str(row) for row in spark.createDataFrame(rows, columns).collect())
    days, near = jobs._where_equal_rows_lie(target, spark.createDataFrame(rows[3:5], columns))
    assert days == [day(0)]
    assert [row.chegada.hour for row in spark.createDataFrame(rows[:6], columns).where(near).collect()] == [3, 4]
