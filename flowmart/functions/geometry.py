"""Planar geometry on district outlines held as nested arrays.

An outline is ``array<array<array<array<double>>>>``: polygons, their rings
(the first is the shell, the others holes) and the ring vertices as
``[lon, lat]``.  All arithmetic is planar, in degrees, as the warehouse has
always measured areas and tolerances.  The functions are built from Spark's
array higher-order functions, so they run in the JVM over a whole column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDARY_TYPE = "array<array<array<array<double>>>>"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_boundary(geometry_type="geometry_type", coordinates="coordinates") -> Column:
    """GeoJSON coordinates text to the nested-array outline.

    A ``Polygon`` becomes a one-polygon list, so Polygon and MultiPolygon
    share one type.  Unknown geometry types give null.
    """
    gt = _col(geometry_type)
    text = _col(coordinates)
    wrapped = (
        F.when(gt == "Polygon", F.concat(F.lit("["), text, F.lit("]")))
        .when(gt == "MultiPolygon", text)
    )
    return F.from_json(wrapped, BOUNDARY_TYPE)


def _next_vertices(ring: Column) -> Column:
    # Vertex i+1 for every vertex i, wrapping to the first; the closing edge
    # of a closed ring has zero length and adds nothing below.
    return F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.array(ring[0]))


def _ring_area(ring: Column) -> Column:
    # Shoelace sum relative to the first vertex, which keeps tiny rings far
    # from the origin precise.  Winding and repeated vertices do not matter.
    x0, y0 = ring[0][0], ring[0][1]
    cross = F.zip_with(
        ring,
        _next_vertices(ring),
        lambda a, b: (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0),
    )
    return F.abs(F.aggregate(cross, F.lit(0.0), lambda acc, v: acc + v)) / 2.0


def boundary_area(boundary="boundary") -> Column:
    """Planar area in square degrees: shells minus holes, summed over polygons."""
    polygon_areas = F.transform(
        _col(boundary),
        lambda poly: F.aggregate(
            F.transform(poly, lambda ring, i: F.when(i == 0, _ring_area(ring)).otherwise(-_ring_area(ring))),
            F.lit(0.0),
            lambda acc, v: acc + v,
        ),
    )
    return F.aggregate(polygon_areas, F.lit(0.0), lambda acc, v: acc + v)


def _ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    # Edges crossed by the ray from the point towards +x (even-odd rule).
    hits = F.zip_with(
        ring,
        _next_vertices(ring),
        lambda a, b: F.when(
            (a[1] > py) != (b[1] > py),
            F.when(px < (b[0] - a[0]) * (py - a[1]) / (b[1] - a[1]) + a[0], F.lit(1)).otherwise(F.lit(0)),
        ).otherwise(F.lit(0)),
    )
    return F.aggregate(hits, F.lit(0), lambda acc, v: acc + v)


def _segment_distance(a: Column, b: Column, px: Column, py: Column) -> Column:
    dx = b[0] - a[0]
    dy = b[1] - a[1]
    len2 = dx * dx + dy * dy
    t = F.when(
        len2 > 0,
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - a[0]) * dx + (py - a[1]) * dy) / len2)),
    ).otherwise(F.lit(0.0))
    return F.hypot(px - (a[0] + t * dx), py - (a[1] + t * dy))


def _ring_distance(ring: Column, px: Column, py: Column) -> Column:
    return F.array_min(F.zip_with(ring, _next_vertices(ring), lambda a, b: _segment_distance(a, b, px, py)))


def point_inside_boundary(boundary, lon, lat) -> Column:
    """True when the point lies inside a polygon (holes are outside)."""
    px, py = _col(lon), _col(lat)
    return F.exists(
        _col(boundary),
        lambda poly: F.aggregate(
            F.transform(poly, lambda ring: _ring_crossings(ring, px, py)), F.lit(0), lambda acc, v: acc + v
        )
        % 2
        == 1,
    )


def boundary_distance(boundary, lon, lat) -> Column:
    """Planar distance from the point to the nearest edge of any ring."""
    px, py = _col(lon), _col(lat)
    per_ring = F.flatten(F.transform(_col(boundary), lambda poly: F.transform(poly, lambda ring: _ring_distance(ring, px, py))))
    return F.array_min(per_ring)


def point_matches_boundary(boundary, lon, lat, tolerance: float) -> Column:
    """Inside the outline, or within ``tolerance`` degrees of one of its edges."""
    return point_inside_boundary(boundary, lon, lat) | (boundary_distance(boundary, lon, lat) <= F.lit(tolerance))


def point_distance(lon1, lat1, lon2, lat2) -> Column:
    """Planar distance in degrees between two points."""
    return F.hypot(_col(lon1) - _col(lon2), _col(lat1) - _col(lat2))


def _vertex_text(v: Column) -> Column:
    return F.concat(v[0].cast("string"), F.lit(" "), v[1].cast("string"))


def boundary_wkt(boundary="boundary") -> Column:
    """Outline as WKT MULTIPOLYGON text, polygons and rings in source order."""

    def ring_text(ring):
        return F.concat(F.lit("("), F.array_join(F.transform(ring, _vertex_text), ", "), F.lit(")"))

    def poly_text(poly):
        return F.concat(F.lit("("), F.array_join(F.transform(poly, ring_text), ", "), F.lit(")"))

    return F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(_col(boundary), poly_text), ", "), F.lit(")"))


def boundary_bbox(boundary="boundary"):
    """(min lon, min lat, max lon, max lat) of every vertex of the outline."""
    verts = F.flatten(F.flatten(_col(boundary)))
    xs = F.transform(verts, lambda v: v[0])
    ys = F.transform(verts, lambda v: v[1])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
