import datetime as dt

import pytest

from tests.compare import spark_rows, sql_rows
from vitrine.analytics import fleet
from vitrine.sinks.targets import Target


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_counts_are_close_to_exact_ones(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = {row[:4]: row[4] for row in spark_rows(fleet.vehicle_counts_cube_approx(spark, folder))}
    want = {row[:4]: row[4] for row in sql_rows(folder, fleet.EXACT_VEHICLES_SQL)}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - exact) <= 0.05 * exact for key, exact in want.items())


def test_stored_days_add_up_for_large_fleets(spark, tmp_path):
    """Made-up pings: 60,000 vehicles on two lines and two days, a third of them on both lines; one day is stored again."""
    target = Target(str(tmp_path / "fleet"), "data", "day")
    pings = spark.range(60_000).selectExpr("explode(IF(id % 3 = 0, array('a', 'b'), array('a'))) AS servico",
                                           "date_add(DATE'2023-01-31', int(id % 2)) AS data", "string(id) AS id_veiculo")
    fleet.store_line_days(pings, target)
    fleet.store_line_days(pings.where("data = DATE'2023-02-01'"), target)
    consortia = spark.createDataFrame([("b", "east")], "servico string, consorcio string")
    rows = {(r.area, r.nome, r.periodo, r.inicio): r.veiculos for r in fleet.vehicle_counts(target.read(spark), consortia).collect()}
    february = dt.date(2023, 2, 1)
    for key, exact in {("cidade", None, "total", None): 60_000, ("cidade", None, "mes", february): 30_000, ("consorcio", "east", "total", None): 20_000,
                       ("linha", "a", "dia", february): 30_000, ("linha", "b", "mes", february): 10_000}.items():
        assert abs(rows[key] - exact) <= 0.03 * exact
    assert {key[1] for key in rows if key[0] == "consorcio"} == {"east"}
