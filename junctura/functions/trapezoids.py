"""SQL expressions for a trapezoid ``p`` with vertical sides at ``x1`` and ``x2``, bottom ``low`` and top ``high``."""

from __future__ import annotations

from junctura.functions.sql import literal

# A point within this distance of an edge, in feet, counts as on the boundary.
BOUNDARY_TOLERANCE_FT = 1e-6
TOLERANCE_SQL = literal(BOUNDARY_TOLERANCE_FT)


def height(edge: str, x: str) -> str:
    """Interpolate y on the bottom or top edge at ``x``, clamped to the edge's endpoints."""
    return f"(p.{edge}1 + (p.{edge}2 - p.{edge}1) * least(1D, greatest(0D, ({x} - p.x1) / (p.x2 - p.x1))))"


def contains_point() -> str:
    """Test whether the point ``x, y`` is inside the trapezoid or on its boundary."""

    def is_inside_edge(edge: str, sign: str) -> str:
        slope_tolerance = (
            f"abs(p.{edge}2 - p.{edge}1) * least(1D, {TOLERANCE_SQL} / (p.x2 - p.x1))"
        )
        return (
            f"{sign}(y - {height(edge, 'x')}) >= -{TOLERANCE_SQL} - {slope_tolerance}"
        )

    in_x_range = f"x >= p.x1 - {TOLERANCE_SQL} AND x <= p.x2 + {TOLERANCE_SQL}"
    in_y_range = f"y >= least(p.low1, p.low2) - {TOLERANCE_SQL} AND y <= greatest(p.high1, p.high2) + {TOLERANCE_SQL}"
    return " AND ".join(
        [
            in_x_range,
            in_y_range,
            is_inside_edge("low", "+"),
            is_inside_edge("high", "-"),
        ]
    )
