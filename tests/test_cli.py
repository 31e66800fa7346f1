"""The command line writes reports and runs single publications."""

from vitrine.__main__ import main


def test_report_and_publication(spark, sf001, tmp_path):
    out = str(tmp_path / "hourly")
    main(["report", "rain_hourly_by_station", "--source", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    root = str(tmp_path / "open")
    main(["publish", "subsidy_days", "--source", sf001, "--root", root, "--end", "2023-01-15"])
    df = spark.read.parquet(f"{root}/subsidio_onibus")
    assert df.count() > 0 and df.agg({"data": "max"}).first()[0].isoformat() <= "2023-01-15"
