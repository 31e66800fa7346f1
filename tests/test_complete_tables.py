"""The complete tables agree with the reports they combine."""

from pyspark.sql import functions as F

from vitrine.analytics import conformity, rain


def test_complete_rain_table(spark, sf001):
    table = rain.complete_rain_table(spark, sf001)
    assert len(table.columns) == 15 and not table.where("acumulado_chuva_72_h < acumulado_chuva_48_h").count()
    parts = rain.rain_rolling_totals(spark, sf001).join(rain.rain_month_to_date(spark, sf001).select("primary_key", "acumulado_chuva_mes"), "primary_key")
    shared = ["primary_key", *rain.ROLLING_SPANS, "acumulado_chuva_mes"]
    rounded = lambda df: df.select("primary_key", *[F.round(c, 6).alias(c) for c in shared[1:]])
    assert table.count() == parts.count() and rounded(table).exceptAll(rounded(parts)).isEmpty()


def test_complete_trip_table(spark, sf001):
    table = conformity.complete_trip_table(spark, sf001)
    assert len(table.columns) == 16 and table.columns[:3] == ["data", "consorcio", "tipo_dia"]
    assert table.count() == table.select("id_viagem").distinct().count()
    shares = conformity.trip_signal_coverage(spark, sf001).count()
    assert table.where("perc_conformidade_registros IS NOT NULL").count() == shares
