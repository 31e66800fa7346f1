"""Source views as of a clock.

A load at a past clock must see the source as it stood then: the rows that
had arrived, and for versioned sources the newest version of each key among
them. These views are what a replay or a backfill reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.clock import ntz
from vitrine.operators.dedupe import latest_per_key


def arrived_by(df: DataFrame, arrival_col: str, clock: dt.datetime | None) -> DataFrame:
    """Rows whose arrival column is at or before ``clock`` (all rows for None)."""
    return df if clock is None else df.where(F.col(arrival_col) <= ntz(clock))


def gps_view(gps: DataFrame, clock: dt.datetime | None, modo: str) -> DataFrame:
    """Pings of one mode (``ONIBUS`` or ``BRT``) captured by ``clock``."""
    return arrived_by(gps, "timestamp_captura", clock).where(F.col("modo") == modo)


def trips_view(trips: DataFrame, processed_before: dt.date | None) -> DataFrame:
    """Trip rows processed before the given day starts."""
    if processed_before is None:
        return trips
    return trips.where(F.col("datetime_processamento")
                       < ntz(dt.datetime.combine(processed_before, dt.time())))


def _narrow(df: DataFrame, keep: list[str], columns) -> DataFrame:
    if columns is None:
        return df
    wanted = list(dict.fromkeys(keep + list(columns)))
    return df.select(*wanted)


def incidents_view(incidents: DataFrame, clock: dt.datetime | None, columns=None) -> DataFrame:
    """Newest version of each incident updated by ``clock``.

    Versions equal on (event, update time) are copies, so narrowing to
    ``columns`` first reads less and gives the same rows.
    """
    src = _narrow(arrived_by(incidents, "data_atualizacao", clock),
                  ["id_evento", "data_atualizacao"], columns)
    return latest_per_key(src, "id_evento", ["data_atualizacao"])


def tickets_view(tickets: DataFrame, clock: dt.datetime | None, columns=None) -> DataFrame:
    """Newest extraction of each ticket taken by ``clock`` (optionally narrowed)."""
    src = _narrow(arrived_by(tickets, "data_extracao", clock), ["id_chamado", "data_extracao"], columns)
    return latest_per_key(src, "id_chamado", ["data_extracao"])


def rain_view(readings: DataFrame, clock: dt.datetime | None) -> DataFrame:
    """Newest transmission of each rain reading loaded by ``clock``.

    Ties on load time go to the greater value, NULL lowest.
    """
    return latest_per_key(arrived_by(readings, "data_carga", clock),
                          "primary_key", ["data_carga", "acumulado_chuva_15_min"])


def satellite_view(cells: DataFrame, clock: dt.datetime | None) -> DataFrame:
    """Newest image of each satellite cell key loaded by ``clock``."""
    return latest_per_key(arrived_by(cells, "data_carga", clock),
                          "primary_key", ["data_carga", "rrqpe"])
