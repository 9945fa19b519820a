"""Exact polygon overlay: split edges at all intersections and find the shapes covering each side of each subsegment."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np


def project(lon, lat):
    """Project longitude and latitude to state plane feet using the isometric latitude."""
    flattening = 1 / 298.257222101
    e = math.sqrt(2 * flattening - flattening**2)

    def isometric_latitude(degrees):
        sine = math.sin(math.radians(degrees))
        return math.atanh(sine) - e * math.atanh(e * sine)

    def parallel_radius(degrees):
        return (
            6378137
            * math.cos(math.radians(degrees))
            / math.sqrt(1 - (e * math.sin(math.radians(degrees))) ** 2)
        )

    cone_constant = math.log(parallel_radius(46) / parallel_radius(44 + 1 / 3)) / (
        isometric_latitude(44 + 1 / 3) - isometric_latitude(46)
    )
    rho, rho_origin = (
        parallel_radius(46)
        / cone_constant
        * math.exp(cone_constant * (isometric_latitude(46) - isometric_latitude(d)))
        for d in (lat, 43 + 2 / 3)
    )
    theta = cone_constant * math.radians(lon + 120.5)
    return (
        8202099.738 + rho * math.sin(theta) / 0.3048,
        (rho_origin - rho * math.cos(theta)) / 0.3048,
    )


def to_exact_point(point):
    return Fraction(point[0]), Fraction(point[1])


def orientation(p, q, r):
    (px, py), (qx, qy), (rx, ry) = (
        to_exact_point(p),
        to_exact_point(q),
        to_exact_point(r),
    )
    return (qx - px) * (ry - py) - (qy - py) * (rx - px)


def is_on_segment(point, p, q):
    return min(p, q) <= point <= max(p, q) and orientation(p, q, point) == 0


def segments_cross(p, q, r, s):
    return (
        len({p, q, r, s}) == 4
        and orientation(p, q, r) * orientation(p, q, s) < 0
        and orientation(r, s, p) * orientation(r, s, q) < 0
    )


class Segments:
    """Line segments with vectorized bounding-box and distance queries."""

    def __init__(self, segments):
        self.ends = np.array(segments, dtype=float).reshape(-1, 2, 2)
        self.low, self.high = (
            self.ends.min(axis=1).T.copy(),
            self.ends.max(axis=1).T.copy(),
        )

    def meeting(self, p, q):
        candidates = np.flatnonzero(
            (self.low[0] <= max(p[0], q[0])) & (self.high[0] >= min(p[0], q[0]))
        )
        return candidates[
            (self.low[1][candidates] <= max(p[1], q[1]))
            & (self.high[1][candidates] >= min(p[1], q[1]))
        ].tolist()

    def within(self, point, radius):
        """Return (distance, index, nearest point) for each segment within ``radius`` of the point, inclusive."""
        candidates = self.meeting(
            (point[0] - radius, point[1] - radius),
            (point[0] + radius, point[1] + radius),
        )
        start = self.ends[candidates, 0]
        direction = self.ends[candidates, 1] - self.ends[candidates, 0]
        fraction = ((point - start) * direction).sum(axis=1) / np.maximum(
            (direction**2).sum(axis=1), 1e-300
        )
        nearest_points = start + np.clip(fraction, 0, 1)[:, None] * direction
        hits = zip(
            np.hypot(*(nearest_points - point).T).tolist(),
            candidates,
            map(tuple, nearest_points.tolist()),
        )
        return [hit for hit in hits if hit[0] <= radius]


class RegionMetrics:
    def __init__(self):
        self.area = 0.0
        self.perimeter = 0.0
        self.corners = []

    @property
    def bounds(self):
        return (
            *np.min(self.corners, axis=0).tolist(),
            *np.max(self.corners, axis=0).tolist(),
        )


class Arrangement:
    """Edges of named shapes split into subsegments, each with the shapes covering its left and right sides."""

    def __init__(self, shapes):
        shapes_by_edge = defaultdict(frozenset)
        for name, rings in shapes.items():
            for p, q in (
                edge for ring in rings for edge in zip(ring, ring[1:] + ring[:1])
            ):
                if p != q:
                    shapes_by_edge[min(p, q), max(p, q)] ^= {name}
        self.edges = [edge for edge in shapes_by_edge if shapes_by_edge[edge]]
        self.owners = [shapes_by_edge[edge] for edge in self.edges]
        self.segments = Segments(self.edges)

        self.parts_of = [self.split(p, q) for p, q in self.edges]
        shapes_by_subsegment = defaultdict(frozenset)
        for subsegments, edge_shapes in zip(self.parts_of, self.owners):
            for subsegment in subsegments:
                shapes_by_subsegment[subsegment] ^= edge_shapes
        self.sides = {}
        for (p, q), boundary_shapes in shapes_by_subsegment.items():
            # A point on an edge is treated as just below it, or just to its right if the edge is vertical.
            right = self.covering(((p[0] + q[0]) / 2, (p[1] + q[1]) / 2))
            self.sides[p, q] = (right ^ boundary_shapes, right)
        self._plain = [
            (*map(float, p), *map(float, q), *sides)
            for (p, q), sides in self.sides.items()
        ]

    def split(self, p, q):
        split_points = {to_exact_point(p), to_exact_point(q)}
        for r, s in (self.edges[index] for index in self.segments.meeting(p, q)):
            split_points.update(
                to_exact_point(end)
                for end in (r, s)
                if end not in (p, q) and is_on_segment(end, p, q)
            )
            if segments_cross(p, q, r, s):
                fraction = orientation(r, s, p) / (
                    orientation(r, s, p) - orientation(r, s, q)
                )
                split_points.add(
                    tuple(
                        a + fraction * (b - a)
                        for a, b in zip(to_exact_point(p), to_exact_point(q))
                    )
                )
        split_points = sorted(split_points)
        return list(zip(split_points, split_points[1:]))

    def covering(self, point):
        x, y = map(float, point)
        candidates = np.flatnonzero(
            (self.segments.low[0] <= x) & (self.segments.high[0] >= x)
        )
        covering_shapes = frozenset()
        for index in candidates[self.segments.low[1][candidates] <= y].tolist():
            p, q = self.edges[index]
            is_bbox_below = p[0] < x < q[0] and max(p[1], q[1]) < y
            if is_bbox_below or (
                p[0] <= point[0] < q[0] and orientation(p, q, point) > 0
            ):
                covering_shapes ^= self.owners[index]
        return covering_shapes

    def label_at(self, point, label_fn):
        """Return the label of the shapes covering the point, or None on a boundary between different labels."""
        for index in self.segments.meeting(point, point):
            for subsegment in self.parts_of[index]:
                if (
                    is_on_segment(point, *subsegment)
                    and len({label_fn(side) for side in self.sides[subsegment]}) == 2
                ):
                    return None
        return label_fn(self.covering(point))

    def outline(self, label_fn):
        """Return (start, end, left label, right label) for each subsegment whose sides have different labels."""
        labelled = (
            ((x1, y1), (x2, y2), label_fn(left), label_fn(right))
            for x1, y1, x2, y2, left, right in self._plain
        )
        return [subsegment for subsegment in labelled if subsegment[2] != subsegment[3]]

    def measure(self, groups_fn):
        """Compute each group's area, perimeter and bounds. ``groups_fn`` maps a set of covering shapes to its groups."""
        metrics_by_group = defaultdict(RegionMetrics)
        get_groups = cache(lambda shapes: set(groups_fn(shapes)))
        for x1, y1, x2, y2, *sides in self._plain:
            left, right = map(get_groups, sides)
            for group in left ^ right:
                metrics = metrics_by_group[group]
                metrics.corners += [(x1, y1), (x2, y2)]
                metrics.area += (
                    (1 if group in left else -1)
                    * (x1 - x2)
                    * ((y1 + y2) / 2 - metrics.corners[0][1])
                )
                metrics.perimeter += math.hypot(x2 - x1, y2 - y1)
        return metrics_by_group

    def borders(self, label_fn):
        lengths = Counter()
        for p, q, *labels in self.outline(label_fn):
            if all(labels):
                lengths[tuple(sorted(labels))] += math.dist(p, q)
        return lengths
