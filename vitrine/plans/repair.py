"""Repair of published tables that late data left incomplete or outdated.

An incremental load never returns to days before its mark, so rows that arrive late stay out and corrected
rows keep their old values. Here a load is run again at the clock of its last run, as a first run into an
empty table beside the published one. The days that differ are replaced, all others keep their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.plans import publications as pub
from vitrine.plans.schedules import RUN_CLOCKS, RUN_ENDS, SATELLITE_CLOCKS
from vitrine.session import new_run_folder
from vitrine.sinks import targets as sinks
from vitrine.sinks.key_index import kept_index
from vitrine.sinks.targets import BUCKET, Target


def _days(rows: DataFrame, date_col: str) -> DataFrame:
    """One line a day that tells its rows apart from other rows, in whatever order they come."""
    names = rows.columns
    digest = F.xxhash64(*names, *(F.col(name).isNull() for name in names)).cast("decimal(38,0)")
    return rows.groupBy(F.col(date_col).alias("dia")).agg(F.count("*").alias("n"), F.sum(digest).alias("d"))


def differences(expected: DataFrame, published: DataFrame, date_col: str) -> DataFrame:
    """Days on which the tables differ: rows that ``published`` lacks, and rows that only it has.

    Null equals null and repeated rows count. Rows are compared on days whose digests differ only.
    """
    ours, theirs = _days(expected, date_col), _days(published, date_col)
    unequal = ours.exceptAll(theirs).unionByName(theirs.exceptAll(ours)).select(F.col("dia").alias("_dia")).distinct().checkpoint(eager=True)

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.join(unequal, F.col(date_col).eqNullSafe(F.col("_dia")), "left_semi").withColumn("_n", F.lit(sign))

    left = counted(expected, 1).unionByName(counted(published, -1)).groupBy(*expected.columns).agg(F.sum("_n").alias("_n"))
    return (left.where("_n <> 0").groupBy(F.col(date_col).alias("dia"))
            .agg(F.sum(F.greatest("_n", F.lit(0))).alias("faltam"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("sobram")))


def bring_level(spark: SparkSession, target: Target, expected: DataFrame, schema: StructType) -> DataFrame:
    """Replace the days of ``target`` that differ from ``expected``; return what differed before."""
    found = differences(expected, target.read(spark, schema), target.date_col).checkpoint(eager=True)
    days = found.select(F.col("dia").alias("_dia"))
    touched = [row[0] for row in days.select(target.bucket_of("_dia")).distinct().collect()]
    if touched:
        same_day = F.col(target.date_col).eqNullSafe(F.col("_dia"))
        kept = target.read_bucketed(spark, schema).where(sinks.bucket_filter(touched)).drop(BUCKET).join(days, same_day, "left_anti")
        rows = kept.unionByName(expected.join(days, same_day, "left_semi"))
        with kept_index(spark, target, schema, buckets=touched):
            sinks.rewrite_buckets(spark, target, rows, touched)
    return found


def repair(spark: SparkSession, root: str, name: str, load: Callable[[str], DataFrame]) -> DataFrame:
    """Bring the publication ``name`` under ``root`` level with its source; ``load`` runs it into the folder it is given.

    Returns ``dia, faltam, sobram`` for the days that were repaired.
    """
    beside = new_run_folder(spark, f"repair-{name}")
    schema = load(beside).schema
    return bring_level(spark, pub.targets(root)[name], pub.targets(beside)[name].read(spark, schema), schema)


def repair_late_data(spark: SparkSession, src_dir: str) -> DataFrame:
    """What late data did to six incremental publications, by day, before their repair."""
    def trips(root: str, end: dt.date) -> DataFrame:
        return pub.completed_trips(spark, src_dir, root, end, processed_before=end + dt.timedelta(days=1))

    def at(load: Callable) -> Callable[[str, dt.datetime], DataFrame]:
        return lambda root, clock: load(spark, src_dir, root, clock)

    loads = {"completed_trips": (trips, RUN_ENDS), "brt_gps": (at(pub.brt_gps), RUN_CLOCKS),
             "incidents_append": (at(pub.incidents_append), RUN_CLOCKS), "incidents_upsert": (at(pub.incidents_upsert), RUN_CLOCKS),
             "rain_readings": (at(pub.rain_readings), RUN_CLOCKS), "satellite_cells": (at(pub.satellite_cells), SATELLITE_CLOCKS)}
    root = new_run_folder(spark, "late_data")

    def repaired(name: str) -> DataFrame:
        load, runs = loads[name]
        for run in runs:
            load(root, run)
        found = repair(spark, root, name, lambda folder: load(folder, runs[-1]))
        return found.select(F.lit(name).alias("alvo"), "dia", "faltam", "sobram")

    with ThreadPoolExecutor(len(loads)) as pool:
        return reduce(DataFrame.unionByName, pool.map(repaired, loads))
