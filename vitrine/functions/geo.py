"""Great-circle distance and WKT shape checks as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere (haversine formula)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_m * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# The shapes of well-known text, and how many positions each of their lists must have; rings also end
# where they began. "#" stands for a list of positions in parentheses and "@" for a list of those. Each
# repeat below is over text of one length and never given back, so shapes of any size are matched in a loop.
WKT_SHAPES = (
    ("POINT", "#", 1, 1), ("LINESTRING", "#", 2, None), ("POLYGON", "@", 4, None), ("MULTIPOINT", "[#@]", 1, None),
    ("MULTILINESTRING", "@", 2, None), ("MULTIPOLYGON", r"\(@(?:,@)*+\)", 4, None),
)


def _tidy(text: Column) -> Column:
    """White space only where it separates numbers, and there a single space."""
    return F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r" ?([(),]) ?|^ | $", "$1")


def _position_in_range(position: Column) -> Column:
    coords = F.split(position, " ")
    lon, lat = (F.get(coords, F.lit(i)).try_cast("double") for i in (0, 1))
    return F.coalesce((F.size(coords) == 2) & lon.between(-180, 180) & lat.between(-90, 90), F.lit(False))


def _shape_ok(col: str | Column, kinds: tuple[str, ...] | None = None) -> Column:
    text = _tidy(_c(col))
    lists = F.transform(F.regexp_extract_all(text, F.lit(r"\(([^()]*)\)"), F.lit(1)), lambda x: F.split(x, ","))
    frame = F.regexp_replace(F.upper(F.regexp_replace(text, r"\([^()]*\)", "#")), r"\(#(?:,#)*+\)", "@")
    known = F.lit(False)
    for name, pattern, least, most in WKT_SHAPES:
        if kinds is None or name in kinds:
            sized = F.forall(lists, lambda x: F.size(x).between(least, most or (1 << 31) - 1))
            closed = F.forall(lists, lambda x: F.element_at(x, 1) == F.element_at(x, -1)) if least == 4 else F.lit(True)
            known = known | (frame.rlike(f"^{name}{pattern}$") & sized & closed)
    in_range = F.forall(lists, lambda x: F.forall(x, _position_in_range))
    return F.when(text.isNotNull(), known & in_range & ~text.rlike("[#@]"))


def wkt_point_ok(col: str | Column) -> Column:
    """True when the text is ``POINT(lon lat)``; null stays null."""
    return _shape_ok(col, ("POINT",))


def wkt_linestring_ok(col: str | Column) -> Column:
    """True when the text is a ``LINESTRING`` of two or more positions in range."""
    return _shape_ok(col, ("LINESTRING",))


def wkt_ok(col: str | Column) -> Column:
    """True for a well-formed point, line or polygon, or several of them, with positions in range."""
    return _shape_ok(col)


def point_lat(col: str | Column) -> Column:
    """Latitude of a WKT point (its second coordinate)."""
    body = F.regexp_extract(_tidy(_c(col)), r"\(([^()]*)\)", 1)
    return F.split(body, " ").getItem(1).try_cast("double")


def point_lon(col: str | Column) -> Column:
    """Longitude of a WKT point (its first coordinate)."""
    body = F.regexp_extract(_tidy(_c(col)), r"\(([^()]*)\)", 1)
    return F.split(body, " ").getItem(0).try_cast("double")
