"""Physical plans: pruning, pushdown and no Python in the load paths."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from vitrine.operators import filters
from vitrine.plans import loads, publications as pub
from vitrine.session import new_run_folder
from vitrine.sinks import targets as sinks
from vitrine.sinks.targets import BUCKET, Target
from vitrine.sources.tables import read_source


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_window_filters_reach_the_scan(spark, sf001):
    src = read_source(spark, sf001, "sumario_servico_dia")
    batch = filters.filter_blackout(filters.filter_until(src, "data", dt.date(2023, 3, 31)), "data",
                                    [(dt.date(2023, 2, 17), dt.date(2023, 2, 22))])
    plan = plan_of(filters.filter_after(batch, "data", dt.date(2023, 1, 15)))
    assert "LessThanOrEqual(data,2023-03-31)" in plan and "GreaterThan(data,2023-01-15)" in plan


def test_mark_reads_one_bucket(spark, sf001):
    root = new_run_folder(spark, "plan-mark")
    pub.incidents_append(spark, sf001, root, dt.datetime(2023, 2, 1, 6))
    t = pub.targets(root)["incidents_append"]
    df = t.read_bucketed(spark, read_source(spark, sf001, "ocorrencia").schema)
    top = df.agg(F.max(BUCKET)).first()[0]
    plan = plan_of(df.where(F.col(BUCKET) == F.lit(top)).agg(F.max("data_particao")))
    assert f"(particao#" in plan and f"= {top.isoformat()})" in plan
    assert "ReadSchema: struct<data_particao:date>" in plan


def test_load_plans_have_no_python(spark, sf001):
    src = read_source(spark, sf001, "chamado")
    from vitrine.plans.views import tickets_view
    batch = tickets_view(src, dt.datetime(2023, 4, 1, 6)).drop("descricao")
    plan = plan_of(batch)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


SCHEMA = StructType([StructField("k", StringType()), StructField("d", DateType()),
                     StructField("v", StringType())])


def test_incremental_equals_full_refresh_without_late_rows(spark, tmp_path):
    # Random made-up keys and days; every row arrives before the run that loads it.
    rnd = random.Random(11)
    rows = [(f"k{i}", dt.date(2024, 1, rnd.randint(1, 28)), str(rnd.random())) for i in range(200)]
    src = spark.createDataFrame(rows, SCHEMA)
    inc = Target(str(tmp_path / "inc"), "d", "month", key="k")
    full = Target(str(tmp_path / "full"), "d", "month", key="k")
    for today in (dt.date(2024, 1, 8), dt.date(2024, 1, 15), dt.date(2024, 1, 29)):
        loads.load_closed_day_upsert(spark, src.where(F.col("d") < today), inc, today)
    loads.load_closed_day_upsert(spark, src, full, dt.date(2024, 1, 29), full_refresh=True)
    assert sorted(inc.read(spark, SCHEMA).collect()) == sorted(full.read(spark, SCHEMA).collect())


def test_repeated_upsert_changes_nothing(spark, tmp_path):
    rows = [(f"k{i}", dt.date(2024, 1 + i % 3, 1 + i % 27), "x") for i in range(60)]
    src = spark.createDataFrame(rows, SCHEMA)
    t = Target(str(tmp_path / "t"), "d", "month", key="k")
    sinks.upsert(spark, t, src)
    once = sorted(t.read(spark, SCHEMA).collect())
    sinks.upsert(spark, t, src)
    assert sorted(t.read(spark, SCHEMA).collect()) == once
