"""Flood events: incidents that happened close together in space and time.

Incidents are sorted into boxes so small that all incidents of one box are neighbours. Within a box no
pairs are needed, and a box with enough incidents needs no counting either. Only incidents of nearby
boxes are compared, and linking two boxes takes one row per place, with its first and last time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.analytics.tickets import FLOOD_KINDS
from vitrine.functions.clock import epoch_micros
from vitrine.functions.geo import EARTH_RADIUS_M, haversine_m
from vitrine.operators.groups import linked_groups
from vitrine.operators.windows import US
from vitrine.plans.views import incidents_view
from vitrine.sources.tables import read_source

NEAR_M = 3000.0
NEAR_HOURS = 24
NEIGHBOURS = 2


def _boxed(incidents: DataFrame, near_m: float, near_hours: int) -> DataFrame:
    """Add ``box``: less than ``near_hours`` long, and with a diagonal of less than ``near_m``."""
    side = math.degrees(near_m / EARTH_RADIUS_M) / 1.42
    return incidents.select(
        "id_evento", "latitude", "longitude", epoch_micros("data_inicio").alias("t"),
        F.struct(F.floor(epoch_micros("data_inicio") / (near_hours * 3600 * US)).alias("t"),
                 F.floor(F.col("latitude") / side).alias("y"), F.floor(F.col("longitude") / side).alias("x")).alias("box"))


def _nearby_boxes(boxes: DataFrame) -> DataFrame:
    """Pairs ``box, other`` of different boxes that may hold neighbours, in both directions.

    Two boxes reach ``near_m`` north and south. Away from the equator meridians draw together, so the
    reach in longitude is taken from the incidents' latitude; it covers both boxes of a pair.
    """
    widest = F.lit(1.42) / F.cos(F.radians(F.least(F.col("far_lat") + 0.1, F.lit(89.9))))
    reach = F.ceil(widest).cast("int") + 1
    around = (boxes.select("box", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("dt"), reach.alias("r"))
              .select("box", "dt", F.explode(F.sequence(F.lit(-2), F.lit(2))).alias("dy"), "r")
              .select("box", "dt", "dy", F.explode(F.sequence(-F.col("r"), F.col("r"))).alias("dx")))
    other = F.struct((F.col("box.t") + F.col("dt")).alias("t"), (F.col("box.y") + F.col("dy")).alias("y"),
                     (F.col("box.x") + F.col("dx")).alias("x"))
    pairs = around.select("box", other.alias("other")).where("box <> other")
    found = pairs.join(boxes.select(F.col("box").alias("other")), "other", "left_semi")
    return found.select("box", "other").unionByName(found.select(F.col("other").alias("box"), F.col("box").alias("other"))).distinct()


def _metres() -> Column:
    return haversine_m("p.latitude", "p.longitude", "q.latitude", "q.longitude")


def flood_events(incidents: DataFrame, near_m: float = NEAR_M, near_hours: int = NEAR_HOURS,
                 neighbours: int = NEIGHBOURS) -> DataFrame:
    """``id_evento, id_grupo, nucleo`` for every incident that belongs to a flood event.

    An incident with at least ``neighbours`` others within ``near_m`` and ``near_hours`` is a core. Cores that
    are neighbours, directly or through other cores, form an event, named by its least core. Other incidents
    join the event of their nearest core, if they have one; the rest is left out. ``id_evento`` is unique.
    """
    placed = _boxed(incidents, near_m, near_hours)
    boxes = placed.groupBy("box").agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("latitude")).alias("far_lat")).checkpoint(eager=True)
    rows = placed.join(boxes.select("box", "n"), "box").checkpoint(eager=True)
    near = _nearby_boxes(boxes).checkpoint(eager=True)
    soon = F.abs(F.col("p.t") - F.col("q.t")) <= near_hours * 3600 * US

    # Few incidents share a box with those that have to be counted, so these comparisons stay few as well.
    sparse = rows.where(F.col("n") <= neighbours)
    here = near.unionByName(boxes.where(F.col("n").between(2, neighbours)).select("box", F.col("box").alias("other")))
    close = (sparse.alias("p").join(here.alias("b"), F.col("p.box") == F.col("b.box"))
             .join(rows.alias("q"), F.col("b.other") == F.col("q.box"))
             .where((F.col("p.id_evento") != F.col("q.id_evento")) & soon & (_metres() <= near_m))
             .select("p.id_evento", F.col("q.id_evento").alias("vizinho"), _metres().alias("m")).checkpoint(eager=True))
    counted = close.groupBy("id_evento").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= neighbours)
    cores = (rows.where(F.col("n") > neighbours).select("id_evento", "box", "latitude", "longitude", "t")
             .unionByName(sparse.join(counted, "id_evento", "left_semi").select("id_evento", "box", "latitude", "longitude", "t"))
             .checkpoint(eager=True))

    # Times of one box are near each other, and of two boxes the one's last and the other's first are the nearest.
    places = cores.groupBy("box", "latitude", "longitude").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    in_time = ((F.col("p.box.t") == F.col("q.box.t"))
               | (F.col("q.first") - F.col("p.last") <= near_hours * 3600 * US))
    links = (places.alias("p").join(near.where((F.col("box.t") < F.col("other.t")) | ((F.col("box.t") == F.col("other.t"))
                                               & (F.col("box") < F.col("other")))).alias("b"), F.col("p.box") == F.col("b.box"))
             .join(places.alias("q"), F.col("b.other") == F.col("q.box")).where(in_time & (_metres() <= near_m))
             .select(F.col("p.box").alias("a"), F.col("q.box").alias("b")).distinct())
    groups = linked_groups(cores.select(F.col("box").alias("key")), links)
    grouped = cores.join(groups.withColumnRenamed("key", "box"), "box")
    names = grouped.groupBy("group").agg(F.min("id_evento").alias("id_grupo"))
    members = grouped.join(names, "group").select("id_evento", "id_grupo").checkpoint(eager=True)
    nearest = (close.join(members.withColumnRenamed("id_evento", "vizinho"), "vizinho")
               .join(members.select("id_evento"), "id_evento", "left_anti")
               .groupBy("id_evento").agg(F.min(F.struct("m", "vizinho", "id_grupo")).alias("c")))
    return (members.withColumn("nucleo", F.lit(True))
            .unionByName(nearest.select("id_evento", "c.id_grupo", F.lit(False).alias("nucleo"))))


def flood_clusters(spark: SparkSession, src_dir: str) -> DataFrame:
    """Current flooding incidents grouped into flood events."""
    current = incidents_view(read_source(spark, src_dir, "ocorrencia"), None, ["descricao", "latitude", "longitude", "data_inicio"])
    floods = current.where(F.col("descricao").isin(list(FLOOD_KINDS))).dropna(subset=["latitude", "longitude", "data_inicio"])
    return flood_events(floods)
