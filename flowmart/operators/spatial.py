"""Point-to-outline distance join and nearest-centre choice.

Spark plans a bare geometric predicate as a nested loop.  Here each outline's
bounding box, widened by the tolerance, is cut into grid cells; each point
falls in exactly one cell, so an equi-join on the cell yields every
candidate pair once, and only those pairs run the exact array test.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowmart import config
from flowmart.functions.geometry import boundary_bbox, point_distance, point_matches_boundary
from flowmart.session import checkpoint_dir


def _cell(value, size):
    return F.floor(value / F.lit(size)).cast("bigint")


def outline_cells(outlines: DataFrame, key: str, tolerance: float, cell: float) -> DataFrame:
    """(key, cx, cy) for every grid cell the widened bounding box touches."""
    x0, y0, x1, y1 = boundary_bbox("boundary")
    boxes = outlines.select(key, x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1")).where(
        F.col("x0").isNotNull()
    )
    xs = F.sequence(_cell(F.col("x0") - tolerance, cell), _cell(F.col("x1") + tolerance, cell))
    ys = F.sequence(_cell(F.col("y0") - tolerance, cell), _cell(F.col("y1") + tolerance, cell))
    return boxes.select(key, F.explode(xs).alias("cx"), "y0", "y1").select(key, "cx", F.explode(ys).alias("cy"))


def within_distance_join(
    points: DataFrame,
    outlines: DataFrame,
    point_keys=("station", "lat", "lon"),
    key: str = "district",
    tolerance: float = config.DISTRICT_TOLERANCE,
    cell: float = config.SPATIAL_CELL,
) -> DataFrame:
    """Left join of points to every outline that contains them or lies within ``tolerance``.

    ``points`` has ``point_keys`` with ``lat`` and ``lon``; ``outlines`` has
    ``key`` and ``boundary``.  Each distinct point gets one row per matching
    outline, or a single row with a null ``key`` when none matches
    (including points without coordinates).
    """
    pts = points.select(*point_keys).distinct()
    located = pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumns(
        {"cx": _cell(F.col("lon"), cell), "cy": _cell(F.col("lat"), cell)}
    )
    cells = outline_cells(outlines, key, tolerance, cell)
    shapes = outlines.select(key, "boundary")
    pairs = (
        located.join(cells, ["cx", "cy"])
        .join(shapes, key)
        .where(point_matches_boundary("boundary", "lon", "lat", tolerance))
        .select(*point_keys, key)
    )
    return pts.join(pairs, list(point_keys), "left")


def nearest_by_distance(candidates: DataFrame, group: str, order) -> DataFrame:
    """First row of each group in the given order (``WindowGroupLimit`` keeps it cheap)."""
    w = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_centre_distance(pairs: DataFrame, outlines: DataFrame, key: str = "district") -> DataFrame:
    """Add the planar distance from each point to its outline's supplied centre."""
    centres = outlines.select(key, "centre_lat", "centre_lon")
    return pairs.join(centres, key, "left").withColumn(
        "centre_distance", point_distance("lon", "lat", "centre_lon", "centre_lat")
    )


def nearest_site_join(points: DataFrame, sites: DataFrame, cell: float = config.SITE_CELL) -> DataFrame:
    """Left join of points (lat, lon) to the nearest site (site_lat, site_lon) by planar distance.

    Ties go to the lower latitude, then longitude.  Points look for sites in their own grid
    cell and the eight around it.  A site found no further away than a cell is wide is the
    nearest, since all others lie beyond those cells; points without one go on with
    cells twice as wide.  Points without coordinates, and all points if there is no site, get nulls.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    finite = lambda lat, lon: F.greatest(F.abs(lat), F.abs(lon)) < float("inf")
    sites = sites.select("site_lat", "site_lon").dropna().where(finite("site_lat", "site_lon")).distinct().checkpoint()
    open_points = points.select("lat", "lon").dropna().where(finite("lat", "lon")).distinct().checkpoint()
    found = []
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    if sites.isEmpty():
        open_points = open_points.limit(0)
    while not open_points.isEmpty():
        near = open_points.select("lat", "lon", F.inline(around)).select(
            "lat", "lon", (_cell(F.col("lon"), cell) + F.col("dx")).alias("cx"), (_cell(F.col("lat"), cell) + F.col("dy")).alias("cy")
        )
        placed = sites.withColumns({"cx": _cell(F.col("site_lon"), cell), "cy": _cell(F.col("site_lat"), cell)})
        distance = point_distance("lon", "lat", "site_lon", "site_lat")
        candidate = F.struct(distance.alias("distance"), "site_lat", "site_lon")
        best = near.join(placed, ["cx", "cy"]).groupBy("lat", "lon").agg(F.min(candidate).alias("best"))
        best = best.where(F.col("best.distance") <= cell).checkpoint()
        found.append(best.select("lat", "lon", "best.site_lat", "best.site_lon"))
        open_points = open_points.join(best, ["lat", "lon"], "left_anti").checkpoint()
        cell *= 2
    nearest = reduce(DataFrame.unionByName, found or [points.select("lat", "lon", "lat", "lon").toDF("lat", "lon", "site_lat", "site_lon").limit(0)])
    return points.join(nearest, ["lat", "lon"], "left")
