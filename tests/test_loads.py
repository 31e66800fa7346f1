"""Load scenarios on small frames: which rows are due and how they land.

Keys, days and values are made up for the tests; a bare number is a day of January 2024.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from vitrine.plans import loads
from vitrine.sinks import targets as sinks
from vitrine.sinks.targets import BUCKET, Target

SCHEMA = StructType([StructField("k", StringType()), StructField("d", DateType()),
                     StructField("v", StringType())])


def jan(day):
    return None if day is None else dt.date(2024, 1, day)


def frame(spark, rows):
    return spark.createDataFrame([(k, jan(d) if isinstance(d, int) or d is None else d, v)
                                  for k, d, v in rows], SCHEMA)


def content(spark, target):
    rows = [(r.k, r.d.day if r.d and r.d.year == 2024 and r.d.month == 1 else r.d, r.v)
            for r in target.read(spark, SCHEMA).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture
def target_dir(tmp_path):
    return str(tmp_path / "target")


def test_closed_day_first_run(spark, target_dir):
    t = Target(target_dir, "d", "day")
    loads.load_closed_day_append(spark, frame(spark, [("a", 8, "x"), ("b", 9, "x"), ("c", 10, "x"),
                                                      ("n", None, "x")]), t, jan(10))
    assert sorted(r[1] for r in content(spark, t)) == [8, 9]


def test_closed_day_late_row_is_skipped(spark, target_dir):
    t = Target(target_dir, "d", "day")
    loads.load_closed_day_append(spark, frame(spark, [("a", 8, "x"), ("b", 9, "x")]), t, jan(10))
    src = frame(spark, [("a", 8, "x"), ("b", 9, "x"), ("late", 9, "x"), ("c", 10, "x"),
                        ("d", 11, "x"), ("e", 12, "x")])
    loads.load_closed_day_append(spark, src, t, jan(12))
    assert [r[0] for r in content(spark, t)] == ["a", "b", "c", "d"]


def test_closed_day_empty_target_has_no_mark(spark, target_dir):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, []))
    loads.load_closed_day_append(spark, frame(spark, [("a", 8, "x"), ("b", 9, "x"), ("c", 10, "x")]),
                                 t, jan(10))
    assert sorted(r[1] for r in content(spark, t)) == [8, 9]


def test_future_mark_is_capped_at_today(spark, target_dir):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, [("z", 20, "x")]))
    src = frame(spark, [(f"r{d}", d, "x") for d in range(8, 21)])
    loads.load_closed_day_append(spark, src, t, jan(12))
    assert content(spark, t) == [("z", 20, "x")]


def test_upsert_moves_a_key_and_empties_its_old_month(spark, target_dir):
    t = Target(target_dir, "d", "month", key="k")
    sinks.replace(t, frame(spark, [("a", dt.date(2023, 12, 31), "old")]))
    loads.load_closed_day_upsert(spark, frame(spark, [("a", 9, "new")]), t, jan(10))
    assert content(spark, t) == [("a", 9, "new")]
    dec = t.read_bucketed(spark, SCHEMA).where(F.col(BUCKET) == F.lit("2023-12-01").cast("date"))
    assert dec.count() == 0


def test_full_upsert_keeps_upstream_deletes_and_withholds(spark, target_dir):
    t = Target(target_dir, "d", "month", key="k")
    first = frame(spark, [("a", 1, "x"), ("b", 2, "x")]).withColumn("descricao", F.lit("text"))
    loads.load_full_upsert(spark, first, t, drop=["descricao"])
    second = frame(spark, [("b", 2, "y"), ("c", 3, "x")]).withColumn("descricao", F.lit("text"))
    loads.load_full_upsert(spark, second, t, drop=["descricao"])
    assert content(spark, t) == [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "x")]
    assert "descricao" not in t.read(spark).columns


def test_null_keys_never_match_and_new_duplicates_are_inserted(spark, target_dir):
    t = Target(target_dir, "d", "day", key="k")
    sinks.replace(t, frame(spark, [(None, 1, "x"), ("a", 1, "x")]))
    sinks.upsert(spark, t, frame(spark, [(None, 1, "y"), ("b", 1, "x"), ("b", 1, "z")]))
    assert content(spark, t) == [("a", 1, "x"), ("b", 1, "x"), ("b", 1, "z"),
                                 (None, 1, "x"), (None, 1, "y")]


def test_two_batch_rows_for_one_published_key_fail_before_writing(spark, target_dir):
    t = Target(target_dir, "d", "day", key="k")
    sinks.replace(t, frame(spark, [("a", 1, "x")]))
    with pytest.raises(sinks.AmbiguousMergeError):
        sinks.upsert(spark, t, frame(spark, [("a", 1, "y"), ("a", 2, "z")]))
    assert content(spark, t) == [("a", 1, "x")]


def test_date_checkpoint_overlap(spark, target_dir, tmp_path):
    t = Target(target_dir, "d", "month", key="k")
    ckpt = str(tmp_path / "ckpt")
    loads.load_date_checkpoint(spark, frame(spark, [("a", 9, "x"), ("b", 10, "x")]), t, ckpt, jan(10))
    src = frame(spark, [("a", 9, "y"), ("b", 10, "y"), ("c", 11, "x")])
    loads.load_date_checkpoint(spark, src, t, ckpt, jan(11))
    assert content(spark, t) == [("a", 9, "x"), ("b", 10, "y"), ("c", 11, "x")]
    assert spark.read.parquet(ckpt).first()[0] == jan(11)


def test_checkpoint_is_not_stored_when_asked_to_stop(spark, target_dir, tmp_path):
    t = Target(target_dir, "d", "month", key="k")
    ckpt = str(tmp_path / "ckpt")
    loads.load_date_checkpoint(spark, frame(spark, [("a", 9, "x")]), t, ckpt, jan(10))
    loads.load_date_checkpoint(spark, frame(spark, [("a", 10, "y")]), t, ckpt, jan(12),
                               store_checkpoint=False)
    assert spark.read.parquet(ckpt).first()[0] == jan(10)


HOUR_SCHEMA = StructType([StructField("k", StringType()), StructField("d", DateType()),
                          StructField("h", StringType())])


@pytest.mark.parametrize("continuous,expected", [(False, ["b", "d"]), (True, ["b", "c", "d"])])
def test_hour_checkpoint_gap(spark, tmp_path, continuous, expected):
    t = Target(str(tmp_path / "t"), "d", "month", key="k")
    ckpt = str(tmp_path / "ckpt")
    sinks.replace(t, spark.createDataFrame([("old", jan(1), "00:00:00")], HOUR_SCHEMA))
    sinks.write_checkpoint(spark, ckpt, dt.datetime(2024, 1, 10, 14, 35))
    src = spark.createDataFrame([("a", jan(10), "13:50:00"), ("b", jan(10), "14:00:00"),
                                 ("c", jan(11), "3:00:00"), ("d", jan(11), "15:00:00")], HOUR_SCHEMA)
    batch = loads.load_hour_checkpoint(spark, src, t, ckpt, "h", dt.datetime(2024, 1, 11, 16, 0),
                                       continuous=continuous)
    assert sorted(r.k for r in batch.collect()) == expected
    assert spark.read.parquet(ckpt).first()[0] == dt.datetime(2024, 1, 11, 16, 0)


def test_one_digit_hours(spark, tmp_path):
    from vitrine.operators.filters import filter_date_and_hour
    src = spark.createDataFrame([("a", jan(10), "6:50:00"), ("b", jan(10), "07:00:00"),
                                 ("c", jan(10), "10:00:00")], HOUR_SCHEMA)
    out = filter_date_and_hour(src, "d", "h", dt.datetime(2024, 1, 10, 7, 20))
    assert sorted(r.k for r in out.collect()) == ["b", "c"]


def test_window_exclusive_with_blackout(spark, target_dir):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, [("o", 14, "old"), ("o", 15, "old")]))
    src = frame(spark, [("n", d, "new") for d in range(14, 27)])
    blackout = [(jan(17), jan(22))]
    loads.load_window_exclusive(spark, src, t, jan(25), blackout=blackout)
    assert content(spark, t) == [("n", 16, "new"), ("n", 23, "new"), ("n", 24, "new"),
                                 ("n", 25, "new"), ("o", 14, "old"), ("o", 15, "old")]


def test_window_backfill_keeps_days_absent_from_the_batch(spark, target_dir):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, [("o", d, "old") for d in range(10, 16)]))
    src = frame(spark, [("n", d, "new") for d in (10, 11, 13, 14, 15)])
    loads.load_window_exclusive(spark, src, t, jan(13), start=jan(10))
    got = {r[1]: r[2] for r in content(spark, t)}
    assert got == {10: "old", 11: "new", 12: "old", 13: "new", 14: "old", 15: "old"}


def test_window_first_run_ignores_start(spark, target_dir):
    t = Target(target_dir, "d", "day")
    loads.load_window_exclusive(spark, frame(spark, [("n", d, "x") for d in range(8, 15)]), t,
                                jan(13), start=jan(10))
    assert sorted(r[1] for r in content(spark, t)) == list(range(8, 14))


def test_window_inclusive_restates_last_day(spark, target_dir):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, [("o", 14, "old"), ("o", 15, "old")]))
    loads.load_window_inclusive(spark, frame(spark, [("n", d, "new") for d in range(14, 18)]), t, jan(16))
    assert content(spark, t) == [("n", 15, "new"), ("n", 16, "new"), ("o", 14, "old")]


@pytest.mark.parametrize("inclusive,expected12", [(False, "old"), (True, "new")])
def test_windows_past_the_end(spark, target_dir, inclusive, expected12):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, [("o", d, "old") for d in range(10, 16)]))
    src = frame(spark, [("n", d, "new") for d in range(10, 16)])
    if inclusive:
        loads.load_window_inclusive(spark, src, t, jan(12))
    else:
        loads.load_window_exclusive(spark, src, t, jan(12))
    got = {r[1]: r[2] for r in content(spark, t)}
    assert got[12] == expected12 and got[11] == "old" and got[15] == "old"


def test_rebuild_drops_old_days(spark, target_dir):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, [("o", 7, "old"), ("o", 8, "old")]))
    src = frame(spark, [("n", 8, "new"), ("n", 9, "new"), ("n", 10, "new")])
    loads.load_closed_day_rebuild(spark, src, t, jan(10))
    assert content(spark, t) == [("n", 8, "new"), ("n", 9, "new")]


def test_partition_overwrite_leaves_other_partitions_files(spark, target_dir):
    t = Target(target_dir, "d", "day")
    sinks.replace(t, frame(spark, [("o", 1, "x"), ("o", 2, "x")]))
    day1 = t.bucket_path(jan(1))
    before = sorted(os.listdir(day1))
    sinks.overwrite_buckets(t, frame(spark, [("n", 2, "y")]))
    assert sorted(os.listdir(day1)) == before


def test_rerun_changes_nothing(spark, target_dir, tmp_path):
    t = Target(target_dir, "d", "month", key="k")
    ckpt = str(tmp_path / "ckpt")
    src = frame(spark, [("a", 9, "x"), ("b", 10, "x")])
    loads.load_date_checkpoint(spark, src, t, ckpt, jan(11))
    once = content(spark, t)
    loads.load_date_checkpoint(spark, src, t, ckpt, jan(11))
    assert content(spark, t) == once


def test_missing_published_column_stops_incremental_run(spark, target_dir):
    from vitrine.analytics.quality import MissingPublishedColumn
    t = Target(target_dir, "d", "day")
    loads.load_closed_day_append(spark, frame(spark, [("a", 8, "x")]), t, jan(10))
    with pytest.raises(MissingPublishedColumn):
        loads.load_closed_day_append(spark, frame(spark, [("b", 10, "x")]).drop("v"), t, jan(12))


def test_full_upsert_rewrites_only_months_with_changes(spark, target_dir):
    t = Target(target_dir, "d", "month", key="k")
    rows = [("a", dt.date(2023, 11, 5), "x"), ("b", dt.date(2023, 12, 5), "x"), ("c", jan(5), "x")]
    loads.load_full_upsert(spark, frame(spark, rows), t)
    november = t.bucket_path(dt.date(2023, 11, 1))
    before = sorted(os.listdir(november))
    changed = rows[:2] + [("c", jan(5), "y")]
    loads.load_full_upsert(spark, frame(spark, changed), t)
    assert sorted(os.listdir(november)) == before
    assert content(spark, t) == [("a", dt.date(2023, 11, 5), "x"), ("b", dt.date(2023, 12, 5), "x"),
                                 ("c", 5, "y")]


def test_checkpoint_rerun_without_news_rewrites_nothing(spark, target_dir, tmp_path):
    t = Target(target_dir, "d", "month", key="k")
    ckpt = str(tmp_path / "ckpt")
    src = frame(spark, [("a", 9, "x"), ("b", 10, "x"), ("c", 11, "x")])
    loads.load_date_checkpoint(spark, src, t, ckpt, jan(10))
    loads.load_date_checkpoint(spark, src, t, ckpt, jan(11))
    january = t.bucket_path(jan(1))
    before = {f: os.path.getmtime(os.path.join(january, f)) for f in os.listdir(january)}
    loads.load_date_checkpoint(spark, src, t, ckpt, jan(11))
    after = {f: os.path.getmtime(os.path.join(january, f)) for f in os.listdir(january)}
    assert before == after
    assert [r[0] for r in content(spark, t)] == ["a", "b", "c"]
