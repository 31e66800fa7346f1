import datetime as dt

from tests.compare import assert_same
from vitrine.analytics import weather


def test_shifts_match_sql(spark, sf001):
    assert_same(weather.sensor_shift_points(spark, sf001), sf001, weather.SENSOR_SHIFTS_SQL)


def test_planted_shift_is_found_and_steady_sensors_stay_silent(spark):
    """Made-up readings: one sensor reads 3 degrees more from the 21st day on, one is steady, one never changes."""
    def reading(station, day, hour, value):
        return (station, dt.datetime(2023, 1, 1, hour) + dt.timedelta(days=day), value, 50.0, None, None)
    rows = [reading(station, day, hour, base + (day * 7 % 5 - 2) * spread + hour % 2)
            for station, spread in (("moved", 0.3), ("steady", 0.3), ("constant", 0.0)) for day in range(40) for hour in (6, 7)
            for base in [20.0 + 3 * (station == "moved" and day >= 20)]]
    rows += rows[:5] + [("single", dt.datetime(2023, 1, 1), 1.0, None, None, None), ("moved", None, 99.0, None, None, None)]
    typed = spark.createDataFrame(rows, "id_estacao string, data_hora timestamp_ntz, temperatura double, umidade double, pressao double, velocidade_vento double")
    found = {(row.id_estacao, row.variavel): row for row in weather.level_shifts(typed).collect()}
    assert set(found) == {("moved", "temperatura"), ("steady", "temperatura")}
    moved = found["moved", "temperatura"]
    assert (moved.ultimo_dia, moved.mudanca) == (dt.date(2023, 1, 20), True) and abs(moved.media_depois - moved.media_antes - 3) < 1e-9
    assert not found["steady", "temperatura"].mudanca
