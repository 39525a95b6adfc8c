"""Planar point-in-polygon joins and station helpers.

Zones are multipolygons given as ``polygons -> rings -> [x, y]`` points.
Only the first ring of each polygon (its outline) is used; holes are
ignored. A point matches a polygon when it lies inside it or on its
boundary.

The join never compares every point with every polygon. Each outline is put
into a grid whose cells are about as wide as the outline, so it touches at
most four of them however large it is, and each point falls in one cell of
every grid in use. Candidates are found with an equi-join on the cell id; the
exact test (ray casting plus an on-edge test) runs only on those candidates,
as a higher-order SQL expression inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outer_rings(zones: DataFrame, coords: str = "coordinates", keep=("location_id", "zone", "borough")) -> DataFrame:
    """One row per polygon: its index and outline as ``array<struct<x,y>>``."""
    exploded = zones.select(*keep, F.posexplode(coords).alias("polygon_index", "rings"))
    ring = F.transform(F.get("rings", F.lit(0)), lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
    return (exploded.select(*keep, F.col("polygon_index").cast("int").alias("polygon_index"), ring.alias("ring"))
            .withColumn("n_points", F.size("ring").cast("int")))


def _edge(ring: Column, i: Column):
    a, b = ring[i], ring[i + 1]
    return a["x"], a["y"], b["x"], b["y"]


def _crossings_inside(ring: Column, px: Column, py: Column) -> Column:
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 2)

    def crosses(acc, i):
        xi, yi, xj, yj = _edge(ring, i)
        hit = ((yi > py) != (yj > py)) & (px < F.try_divide((xj - xi) * (py - yi), yj - yi) + xi)
        return acc + F.when(hit, 1).otherwise(0)

    return F.aggregate(idx, F.lit(0), crosses) % 2 == 1


def on_boundary(ring: Column, px: Column, py: Column) -> Column:
    """True when ``(px, py)`` lies on an edge of the ring (collinear and within the edge's extent)."""
    idx = F.sequence(F.lit(0), F.size(ring) - 2)

    def on_edge(i):
        xi, yi, xj, yj = _edge(ring, i)
        cross = (xj - xi) * (py - yi) - (yj - yi) * (px - xi)
        return ((cross == 0) & (px >= F.least(xi, xj)) & (px <= F.greatest(xi, xj))
                & (py >= F.least(yi, yj)) & (py <= F.greatest(yi, yj)))

    return F.exists(idx, on_edge)


def contains_or_touches(ring: Column, px: Column, py: Column) -> Column:
    """True when ``(px, py)`` is inside the closed ring or on its boundary.

    Ray casting counts crossings of a horizontal ray with the edges; a point
    on an edge is detected separately, since ray casting alone includes some
    edges and not others.
    """
    n = F.size(ring)
    return F.when(n >= 2, on_boundary(ring, px, py) | _crossings_inside(ring, px, py)).otherwise(F.lit(False))


def strictly_contains(ring: Column, px: Column, py: Column) -> Column:
    """True when ``(px, py)`` is inside the ring and not on its boundary."""
    n = F.size(ring)
    return F.when(n >= 2, ~on_boundary(ring, px, py) & _crossings_inside(ring, px, py)).otherwise(F.lit(False))


#: Smallest grid: cells of 4^-20 (about 1e-12) units, for outlines that are points.
FINEST_GRID = -20


def _cell(v: Column, grid: Column) -> Column:
    return F.floor(v / F.pow(F.lit(4.0), grid)).cast("long")


def _candidates(coords: DataFrame, outlines: DataFrame) -> DataFrame:
    """Pairs ``(_px, _py, _ring)`` of points and outlines whose bounding box holds them."""
    boxes = outlines.select(
        "_ring", F.array_min("ring.x").alias("minx"), F.array_max("ring.x").alias("maxx"),
        F.array_min("ring.y").alias("miny"), F.array_max("ring.y").alias("maxy")).distinct()
    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    # The logarithm of 0 is null, which greatest() skips.
    grid = F.greatest(F.ceil(F.log2(extent) / 2), F.lit(FINEST_GRID)).cast("int")
    boxes = boxes.withColumn("grid", grid)
    cells = (boxes.withColumn("cx", F.explode(F.sequence(_cell(F.col("minx"), F.col("grid")), _cell(F.col("maxx"), F.col("grid")))))
             .withColumn("cy", F.explode(F.sequence(_cell(F.col("miny"), F.col("grid")), _cell(F.col("maxy"), F.col("grid"))))))
    # One grid per power of 4 between the smallest and the largest outline: a few numbers.
    grids = [r.grid for r in boxes.select("grid").distinct().collect() if r.grid is not None]
    keyed = (coords.withColumn("grid", F.explode(F.array(*[F.lit(g) for g in grids]).cast("array<int>")))
             .withColumn("cx", _cell(F.col("_px"), F.col("grid"))).withColumn("cy", _cell(F.col("_py"), F.col("grid"))))
    in_box = F.col("_px").between(F.col("minx"), F.col("maxx")) & F.col("_py").between(F.col("miny"), F.col("maxy"))
    return keyed.join(cells, ["grid", "cx", "cy"]).where(in_box).select("_px", "_py", "_ring").distinct()


def point_in_polygon_join(points: DataFrame, rings: DataFrame, x: str = "lng", y: str = "lat",
                          zone_cols=("location_id", "zone"), mode: str = "touches", order=None) -> DataFrame:
    """Left join of points to the zones whose outline contains them.

    ``points`` must carry the coordinate columns ``x`` and ``y``. With
    ``mode="touches"`` every point row is returned once per zone that
    contains or touches it (a point on an edge shared by several zones gets
    one row per zone). With ``mode="first_strict"`` only zones that strictly
    contain the point count, and only the first of them by the columns or
    expressions in ``order`` (default: the first zone column). A point matching
    nothing is returned once with null zone columns.
    """
    if mode not in ("touches", "first_strict"):
        raise ValueError(f"unknown mode {mode!r}")
    # Test each distinct coordinate once, then attach zones to every point row.
    coords = points.select(F.col(x).alias("_px"), F.col(y).alias("_py")).distinct()
    # Outlines are long: only their hash and box take part in the search for candidates.
    outlines = rings.select(*zone_cols, "ring", F.xxhash64("ring").alias("_ring"))
    cand = _candidates(coords, outlines).join(outlines, "_ring")
    px, py = F.col("_px"), F.col("_py")
    if mode == "touches":
        matched = (cand.where(contains_or_touches(F.col("ring"), px, py))
                   .select("_px", "_py", *zone_cols).distinct())
    else:
        keys = [F.col(k) if isinstance(k, str) else k for k in order or zone_cols[:1]]
        first = F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], *zone_cols)).alias("_first")
        matched = (cand.where(strictly_contains(F.col("ring"), px, py)).groupBy("_px", "_py").agg(first)
                   .select("_px", "_py", *[F.col(f"_first.{c}").alias(c) for c in zone_cols]))
    cond = (F.col(x) == F.col("_px")) & (F.col(y) == F.col("_py"))
    return points.join(matched, cond, "left").drop("_px", "_py")


def station_points(trips: DataFrame) -> DataFrame:
    """Distinct ``(id, lat, lng)`` at either end of any trip, from one scan."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("id"), F.col("start_station_latitude").alias("lat"),
                 F.col("start_station_longitude").alias("lng")),
        F.struct(F.col("end_station_id").alias("id"), F.col("end_station_latitude").alias("lat"),
                 F.col("end_station_longitude").alias("lng")))
    return trips.select(F.explode(ends).alias("s")).select("s.id", "s.lat", "s.lng").distinct()


def station_departures(trips: DataFrame) -> DataFrame:
    """Trips per start station with the smallest (lat, lng) seen as its position."""
    pos = F.min(F.struct(F.col("start_station_latitude").alias("lat"), F.col("start_station_longitude").alias("lng")))
    return (trips.groupBy(F.col("start_station_id").alias("id"))
            .agg(pos.alias("p"), F.count(F.lit(1)).alias("count"))
            .select("id", "p.lat", "p.lng", "count"))


def filter_bounding_box(df: DataFrame, west: float, south: float, east: float, north: float,
                        x: str = "lng", y: str = "lat") -> DataFrame:
    """Rows whose point lies inside the box, bounds included."""
    return df.where(F.col(x).between(west, east) & F.col(y).between(south, north))
