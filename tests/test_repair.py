import datetime as dt
from collections import Counter

import pytest

from tests.compare import spark_rows
from vitrine.plans import publications as pub
from vitrine.plans import repair, schedules
from vitrine.sinks import targets as sinks
from vitrine.sinks.key_index import published_keys
from vitrine.sinks.targets import Target


def _by_day(expected, published, column):
    day = expected.columns.index(column)
    ours, theirs = Counter(spark_rows(expected)), Counter(spark_rows(published))
    found = {}
    for rows, place in ((ours - theirs, 0), (theirs - ours, 1)):
        for row, n in rows.items():
            found.setdefault(row[day], [0, 0])[place] += n
    return {key: tuple(value) for key, value in found.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["rain_readings", "incidents_append"])
def test_published_tables_equal_a_first_run_afterwards(spark, folder, name, request, tmp_path):
    folder, load = request.getfixturevalue(folder), getattr(pub, name)
    for clock in schedules.RUN_CLOCKS:
        schema = load(spark, folder, str(tmp_path / "a"), clock).schema
    load(spark, folder, str(tmp_path / "b"), clock)
    target, first = (pub.targets(str(tmp_path / side))[name] for side in "ab")
    want = _by_day(first.read(spark, schema), target.read(spark, schema), target.date_col)
    found = repair.repair(spark, str(tmp_path / "a"), name, lambda root: load(spark, folder, root, clock))
    assert {row[0]: row[1:] for row in spark_rows(found)} == want
    assert want or name != "rain_readings"
    assert spark_rows(target.read(spark, schema)) == spark_rows(first.read(spark, schema))
    assert repair.differences(first.read(spark, schema), target.read(spark, schema), target.date_col).isEmpty()


def test_only_days_that_differ_are_replaced(spark, tmp_path):
    """Made-up rows: a repeat is missing, one value is outdated, one row is left over; the key index follows."""
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(days=n)
    schema = "id string, dia date, v double"
    good = [("a", day(0), 1.0), ("b", day(1), None), ("c", day(2), 3.0), ("c2", day(2), 3.0), ("d", day(40), 1.0)]
    old = [("a", day(0), 1.0), ("b", day(1), None), ("c", day(2), 2.0), ("x", day(70), 9.0), ("d", day(40), 1.0)]
    target = Target(str(tmp_path / "t"), "dia", "month", key="id")
    expected, published = spark.createDataFrame(good, schema), spark.createDataFrame(old, schema)
    sinks.replace(target, published)
    published_keys(spark, target, published.schema)
    untouched = sorted(tmp_path.glob("t/*=2023-02-01/*.parquet"))
    found = repair.bring_level(spark, target, expected, published.schema)
    assert {tuple(row) for row in found.collect()} == {(day(2), 2, 1), (day(70), 0, 1)}
    assert spark_rows(target.read(spark, published.schema)) == spark_rows(expected)
    assert sorted(tmp_path.glob("t/*=2023-02-01/*.parquet")) == untouched and untouched
    assert {row.id for row in published_keys(spark, target, published.schema).collect()} == {row[0] for row in good}
