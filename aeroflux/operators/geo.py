"""Point-in-polygon join: give every point the time zone of the polygon containing it.

Spark has no spatial join, so it is built from equi-joins and array
functions, all JVM-side:

1. Each polygon's bounding box is cut into grid cells of ``cell_degrees``;
   a point equi-joins the cell table on its own cell, which yields only the
   polygons whose box may contain it.
2. Every ring edge (outline and holes) is filed under each latitude band of
   height ``cell_degrees`` it spans. The even-odd rule counts crossings of a
   horizontal ray from the point, and only edges spanning the point's
   latitude can cross it, so the point is tested against the edges of its own
   band of each candidate polygon, not against whole rings. A point whose
   band holds no edge of a polygon is outside it.
3. Candidates are folded back to one row per input point; where polygons of
   different zones contain a point the smallest zone name wins.

Both lookup tables (cells and banded edges) are computed once and stored, so
Spark knows their size in bytes: it broadcasts them below its threshold for
broadcasts and joins them with a shuffle above it.
Polygons crossing the antimeridian must be split by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroflux.session import store

# Crossings of the ray from (x, y) towards +x with the edges of one band.
# The nested CASE keeps the division away from horizontal edges.
_CROSSINGS_SQL = """
aggregate(EDGES, 0, (acc, e) -> acc +
  CASE WHEN (e.y1 > {y}) <> (e.y2 > {y}) THEN
    CASE WHEN {x} < (e.x2 - e.x1) * ({y} - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END
  ELSE 0 END)
"""


def crossings(x: str, y: str) -> Column:
    """Number of edges in column ``EDGES`` crossed by the ray from point (x, y)."""
    return F.expr(_CROSSINGS_SQL.format(x=x, y=y))


def polygon_cells(polygons: DataFrame, cell_degrees: float) -> DataFrame:
    """One row per (grid cell, polygon) for every cell the polygon's outline box touches."""
    outline = F.col("rings")[0]
    boxed = polygons.select(
        "polygon_id",
        F.array_min(F.transform(outline, lambda p: p["lon"])).alias("min_lon"),
        F.array_max(F.transform(outline, lambda p: p["lon"])).alias("max_lon"),
        F.array_min(F.transform(outline, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(outline, lambda p: p["lat"])).alias("max_lat"),
    )
    g = F.lit(cell_degrees)
    return boxed.select(
        "polygon_id", "min_lon", "max_lon", "min_lat", "max_lat",
        F.explode(F.sequence(F.floor(F.col("min_lon") / g), F.floor(F.col("max_lon") / g))).alias("cell_x"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_lat") / g), F.floor(F.col("max_lat") / g))).alias("cell_y"),
    )


def banded_edges(polygons: DataFrame, cell_degrees: float) -> DataFrame:
    """polygon_id, zone, cell_y, EDGES: the ring edges spanning each latitude band."""
    g = F.lit(cell_degrees)
    rings = polygons.select("polygon_id", "zone", F.explode("rings").alias("ring"))
    rings = rings.filter(F.size("ring") >= 2)
    edges = rings.select(
        "polygon_id", "zone",
        F.explode(F.arrays_zip(
            F.slice("ring", 1, F.size("ring") - 1).alias("a"),
            F.slice("ring", 2, F.size("ring") - 1).alias("b"),
        )).alias("e"),
    ).select(
        "polygon_id", "zone",
        F.struct(F.col("e.a.lon").alias("x1"), F.col("e.a.lat").alias("y1"),
                 F.col("e.b.lon").alias("x2"), F.col("e.b.lat").alias("y2")).alias("edge"),
    )
    lo = F.least(F.col("edge.y1"), F.col("edge.y2"))
    hi = F.greatest(F.col("edge.y1"), F.col("edge.y2"))
    banded = edges.select(
        "polygon_id", "zone", "edge",
        F.explode(F.sequence(F.floor(lo / g), F.floor(hi / g))).alias("cell_y"),
    )
    return banded.groupBy("polygon_id", "zone", "cell_y").agg(F.collect_list("edge").alias("EDGES"))


def geo_timezone_join(points: DataFrame, polygons: DataFrame, lon_col: str = "LONGITUDE",
                      lat_col: str = "LATITUDE", zone_col: str = "TIMEZONE",
                      cell_degrees: float = 1.0) -> DataFrame:
    """Add ``zone_col``: the zone of a polygon containing each point, NULL if none.

    Every input row comes out exactly once (repeated points included); a point
    with a NULL coordinate gets a NULL zone. Points exactly on an edge may go
    either way.
    """
    g = F.lit(cell_degrees)
    point_cols = points.columns
    keyed = points.withColumns({
        "_point": F.monotonically_increasing_id(),
        "cell_x": F.floor(F.col(lon_col) / g),
        "cell_y": F.floor(F.col(lat_col) / g),
    })
    cells = store(polygon_cells(polygons, cell_degrees).drop(
        "min_lon", "max_lon", "min_lat", "max_lat"), "zone-cells")
    bands = store(banded_edges(polygons, cell_degrees), "zone-edges")
    candidates = (
        keyed.join(cells, ["cell_x", "cell_y"], "left")
        .join(bands, ["polygon_id", "cell_y"], "left")
    )
    inside = F.when(F.col("EDGES").isNotNull(), (crossings(lon_col, lat_col) % 2) == 1)
    zoned = candidates.withColumn("_zone", F.when(F.coalesce(inside, F.lit(False)), F.col("zone")))
    return zoned.groupBy("_point", *point_cols).agg(F.min("_zone").alias(zone_col)).drop("_point")
