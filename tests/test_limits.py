"""Texts at and beyond the limits of what the parsers accept, made up for the tests."""

from pyspark.sql import functions as F

from vitrine.functions.clock import time_of_day_seconds
from vitrine.functions.geo import wkt_ok


def test_impossible_times_are_null(spark):
    times = {"9:10:00": 33_000.0, "23:59:59.5": 86_399.5, " 00:00:00 ": 0.0, "24:00:00": None, "99:00:00": None, "1:60:00": None,
             "1:2:60": None, "1:2:3:4": None, "1:2": None, "-1:00:00": None, "": None, None: None}
    rows = spark.createDataFrame([(text,) for text in times], "t string").select("t", time_of_day_seconds("t").alias("s")).collect()
    assert {row.t: row.s for row in rows} == times


def test_shapes_of_any_size(spark):
    ring = "(0 0, 0 1, 1 1, 0 0)"
    shapes = {"multi": f"MULTIPOLYGON ({', '.join([f'({ring})'] * 20_000)})", "holes": f"POLYGON ({', '.join([ring] * 20_000)})",
              "lines": f"MULTILINESTRING ({', '.join(['(0 0, 1 1)'] * 20_000)})", "points": f"MULTIPOINT ({', '.join(['(0 0)'] * 20_000)})"}
    wrong = {"open": shapes["multi"][:-1], "comma": shapes["multi"][:-1] + ",)", "mark": "POINT#", "marks": "POLYGON@", "two": "POINT (0 0), (0 0)",
             "flat": f"MULTIPOLYGON ({ring})", "outside": f"POLYGON ({ring}), {ring}"}
    rows = spark.createDataFrame(list((shapes | wrong).items()), "name string, text string").select("name", wkt_ok(F.col("text")).alias("ok")).collect()
    assert {row.name for row in rows if row.ok} == set(shapes)
