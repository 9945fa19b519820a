"""SQL expressions for planar geometry.

A point is ``struct<x, y>``, a ring an array of points and a polygon an array of rings under the even-odd rule.
A segment is the four columns ``x1, y1, x2, y2``; functions identify a segment by its column prefix.
"""

from __future__ import annotations

POINT_TYPE = "struct<x:double,y:double>"
POLYGON_TYPE = f"array<array<{POINT_TYPE}>>"
Z_ORDER_BITS = 24


def is_finite(x: str, y: str) -> str:
    """Test whether both coordinates are finite. Never evaluates to NULL."""
    return f"coalesce(abs({x}) < double('inf') AND abs({y}) < double('inf'), false)"


def distance(dx: str, dy: str) -> str:
    """Compute the Euclidean length of a vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def side(prefix: str, x: str, y: str) -> str:
    """Compute the point's orientation: 1 if left of the segment's line, -1 if right of it and 0 if collinear."""
    s = prefix
    return f"signum(({s}x2 - {s}x1) * ({y} - {s}y1) - ({s}y2 - {s}y1) * ({x} - {s}x1))"


def is_on_segment(prefix: str, x: str, y: str) -> str:
    """Test whether the point lies exactly on the segment, including its endpoints."""
    s = prefix
    return (
        f"({x} >= least({s}x1, {s}x2) AND {x} <= greatest({s}x1, {s}x2) "
        f"AND {y} >= least({s}y1, {s}y2) AND {y} <= greatest({s}y1, {s}y2) AND {side(s, x, y)} = 0)"
    )


def segments_cross(a: str, b: str) -> str:
    """Test whether two segments intersect at a single point that is not an endpoint of either."""
    return (
        f"({side(a, f'{b}x1', f'{b}y1')} * {side(a, f'{b}x2', f'{b}y2')} < 0 "
        f"AND {side(b, f'{a}x1', f'{a}y1')} * {side(b, f'{a}x2', f'{a}y2')} < 0)"
    )


def nearest_fraction(x: str, y: str) -> str:
    """Locate the point on the segment nearest to (x, y), as a fraction of its length from 0 to 1."""
    dot_product = f"({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1)"
    return f"least(1D, greatest(0D, try_divide({dot_product}, (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))))"


def close_ring(ring: str) -> str:
    """Append the ring's first point unless the ring is already closed."""
    return f"IF(get({ring}, 0) != try_element_at({ring}, -1), array_append({ring}, {ring}[0]), {ring})"


def _sum_over_edges(polygon: str, term: str) -> str:
    """Sum an expression of ``ring[i - 1]`` and ``ring[i]`` over the edges of a polygon's closed rings."""
    return f"""aggregate(filter({polygon}, ring -> size(ring) > 1), 0D,
        (total, ring) -> total + aggregate(sequence(1, size(ring) - 1), 0D, (part, i) -> part + {term}))"""


def signed_area(polygon: str) -> str:
    """Compute the area of the counterclockwise rings minus that of the clockwise rings."""
    return _sum_over_edges(
        polygon,
        "(ring[i - 1].x - ring[i].x) * ((ring[i - 1].y + ring[i].y) / 2 - ring[0].y)",
    )


def perimeter(polygon: str) -> str:
    """Compute the total length of all rings."""
    return _sum_over_edges(
        polygon, "hypot(ring[i].x - ring[i - 1].x, ring[i].y - ring[i - 1].y)"
    )


def bounds(polygon: str) -> list[str]:
    """Return expressions for the bounding box columns ``x_min, y_min, x_max, y_max``."""
    return [
        f"array_{agg}(transform({polygon}, ring -> array_{agg}(ring.{axis}))) AS {axis}_{agg}"
        for agg in ("min", "max")
        for axis in "xy"
    ]


def z_order(cell_x: str, cell_y: str) -> str:
    """Interleave the low bits of two bigint cell indices into a Z-order key, which mostly preserves locality."""
    # Parsing binary digits as base 4 moves bit i to bit 2i.
    even, odd = (
        f"bigint(conv(bin({cell} & {2**Z_ORDER_BITS - 1}), 4, 10))"
        for cell in (cell_x, cell_y)
    )
    return f"{even} + 2 * {odd}"
