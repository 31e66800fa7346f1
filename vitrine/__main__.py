"""Command line: run the publications or write a report.

    python -m vitrine cycle --source RAW --root OUT [--clock "2023-04-01 06:00"] [--end 2023-03-31]
    python -m vitrine publish NAME --source RAW --root OUT [--clock ...] [--end ...] [--start ...]
    python -m vitrine report NAME --source RAW --out PATH

Without ``--clock`` the current local time of the publisher's zone is used and
``--end`` defaults to the day before it. The session takes its settings
(master, ``spark.checkpoint.dir``) from ``spark-submit`` or the cluster's
defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from vitrine.functions.clock import local_now
from vitrine.plans import publications as pub
from vitrine.plans.schedules import run_publication_cycle_into
from vitrine.session import build_session

# Publications runnable one by one: name -> (function, argument kind).
PUBLICATIONS = {
    "subsidy_days": (pub.subsidy_days, "end"), "planned_trips": (pub.planned_trips, "end"),
    "completed_trips": (pub.completed_trips, "end"), "bus_gps": (pub.bus_gps, "clock"),
    "brt_gps": (pub.brt_gps, "clock"), "incidents_append": (pub.incidents_append, "clock"),
    "incidents_upsert": (pub.incidents_upsert, "clock"), "tickets": (pub.tickets, "clock"),
    "rain_readings": (pub.rain_readings, "clock"), "satellite_cells": (pub.satellite_cells, "clock"),
    "weather_readings": (pub.weather_readings, "clock"), "attendance": (pub.attendance, "clock"),
    "student_movements": (pub.student_movements, "clock"),
    "masked_movements": (pub.masked_movements, "clock"), "stations": (pub.stations, None),
}
# Report modules searched for a function of (spark, source folder).
REPORT_MODULES = ("gps", "trips", "conformity", "routes", "rain", "satellite", "weather",
                  "tickets", "incidents", "floods", "tracks", "fleet", "schools", "quality")


def _args(argv=None):
    p = argparse.ArgumentParser(prog="vitrine")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("cycle", "publish"):
        c = sub.add_parser(name)
        if name == "publish":
            c.add_argument("name", choices=sorted(PUBLICATIONS))
            c.add_argument("--start", type=dt.date.fromisoformat)
            c.add_argument("--require-valid-geometry", action="store_true",
                           help="planned_trips: stop while a route shape or terminal is malformed")
        c.add_argument("--source", required=True)
        c.add_argument("--root", required=True)
        c.add_argument("--clock", type=dt.datetime.fromisoformat)
        c.add_argument("--end", type=dt.date.fromisoformat)
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--source", required=True)
    r.add_argument("--out", required=True)
    return p.parse_args(argv)


def _report(name: str):
    for module in REPORT_MODULES:
        found = getattr(importlib.import_module(f"vitrine.analytics.{module}"), name, None)
        if callable(found):
            return found
    raise SystemExit(f"unknown report {name}")


def main(argv=None) -> None:
    a = _args(argv)
    spark = build_session(app_name=f"vitrine-{a.command}")
    if a.command == "report":
        _report(a.name)(spark, a.source).write.mode("overwrite").parquet(a.out)
        return
    clock = a.clock or local_now()
    end = a.end or (clock.date() - dt.timedelta(days=1))
    if a.command == "cycle":
        for row in run_publication_cycle_into(spark, a.source, a.root, clock, end, weather=True).collect():
            print(f"{row.alvo}\t{row.linhas}")
        return
    func, kind = PUBLICATIONS[a.name]
    if kind == "end":
        strict = {"require_valid_geometry": a.require_valid_geometry} if a.name == "planned_trips" else {}
        func(spark, a.source, a.root, end, start=a.start, **strict)
    elif kind == "clock":
        func(spark, a.source, a.root, clock)
    else:
        func(spark, a.source, a.root)


if __name__ == "__main__":
    main()
