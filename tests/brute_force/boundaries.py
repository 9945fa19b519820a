"""Reference model of the boundary layers as a single exact planar arrangement, and a minimal shapefile parser."""

import struct
from collections import namedtuple
from functools import cache, cached_property

from tests.brute_force.shapes import Arrangement, project

REGION_LAYERS = ("city_a", "city_b", "city_c", "county_a", "county_b")
ZIP_LAYERS = ("zip_a", "zip_b", "zip_c")
LABEL_FIELDS = dict(
    zip(
        REGION_LAYERS + ZIP_LAYERS,
        "CITYNAME CITY_NAME NAME COUNTY NAME ZIPCODE ZIP ZCTA5CE10".split(),
    )
)
Feature = namedtuple("Feature", "layer id label")
EXTENT = Feature("extent", 0, "")
EXTENT_RING = [
    project(*c)
    for c in (
        (-123.915, 44.624),
        (-121.385, 44.624),
        (-121.385, 45.856),
        (-123.915, 45.856),
    )
]


def parse_rings(geom):
    return [
        [(p["x"], p["y"]) for p in ring if p and None not in p.values()]
        for ring in geom or []
    ]


def project_and_close_rings(rings, srid):
    rings = [[project(*p) if srid == 4326 else p for p in ring] for ring in rings]
    return [ring + ring[:1] if ring and ring[0] != ring[-1] else ring for ring in rings]


def row_to_feature(row):
    label = (
        row["zipcode"]
        if row["layer"] == "zip_a"
        else row.get("city_name", row.get("county", row.get("zip")))
    )
    return Feature(row["layer"], row["feature_id"], "" if label is None else str(label))


def get_layer_label(covering_features, layer):
    labels = [f.label for f in covering_features if f.layer == layer and f.label]
    return min(
        (label for label in labels if layer != "zip_b" or label[0] == "9"), default=""
    )


def resolve_label(covering_features, layers):
    if EXTENT not in covering_features or not any(
        f.layer in layers for f in covering_features
    ):
        return None
    candidates = (
        (
            get_layer_label(covering_features, layer),
            " County" * layer.startswith("county"),
        )
        for layer in layers
    )
    return next((label + suffix for label, suffix in candidates if label), "")


def drop_slivers(measures):
    return {key: measure for key, measure in measures.items() if measure.area >= 1}


class Boundaries:
    def __init__(self, shapes):
        self.shapes = shapes
        self.compiled, self.labeller, self.labels_at = map(
            cache, (self._compiled, self._labeller, self._labels_at)
        )

    @cached_property
    def arrangement(self):
        return Arrangement({**self.shapes, EXTENT: [EXTENT_RING]})

    @cached_property
    def own(self):
        return self.arrangement.measure(lambda features: features - {EXTENT})

    def _compiled(self, layers):
        return drop_slivers(
            self.arrangement.measure(
                lambda features: {resolve_label(features, layers)} - {None}
            )
        )

    def _labeller(self, layers):
        return cache(
            lambda features: (
                label
                if (label := resolve_label(features, layers)) in self.compiled(layers)
                else None
            )
        )

    def _labels_at(self, point):
        if None in point:
            return None, None
        return tuple(
            self.arrangement.label_at(point, self.labeller(layers))
            for layers in (REGION_LAYERS, ZIP_LAYERS)
        )


def parse_shapefile_records(shp, dbf):
    """Return (record number, fields, rings or point) for each non-deleted record, or None if the files are corrupt."""
    try:
        shp_size, (n_records, header_size, record_size) = 2 * struct.unpack(
            ">i", shp[24:28]
        )[0], struct.unpack("<IHH", dbf[4:12])
        if (
            shp[:4] != b"\0\0\x27\x0a"
            or len(shp) < shp_size
            or len(dbf) < header_size + n_records * record_size
        ):
            return None
        shapes, offset = [], 100
        while offset < shp_size:
            body = shp[
                offset
                + 8 : (
                    offset := offset
                    + 8
                    + 2 * struct.unpack(">i", shp[offset + 4 : offset + 8])[0]
                )
            ]
            if body[0] == 5:
                n_rings, n_points = struct.unpack("<ii", body[36:44])
                ring_starts = struct.unpack(f"<{n_rings}i", body[44 : 44 + 4 * n_rings])
                points = list(
                    struct.iter_unpack("<dd", body[44 + 4 * n_rings :][: 16 * n_points])
                )
                shapes.append(
                    [
                        points[start:end]
                        for start, end in zip(ring_starts, (*ring_starts[1:], n_points))
                    ]
                )
            else:
                shapes.append(struct.unpack("<dd", body[4:20]) if body[0] == 1 else [])
    except (TypeError, struct.error):
        return None
    if len(shapes) != n_records:
        return None
    records = []
    for index, shape in enumerate(shapes):
        row = dbf[header_size + index * record_size :][:record_size]
        fields = {}
        remaining = row[1:]
        for descriptor in (
            dbf[offset : offset + 32] for offset in range(32, header_size - 1, 32)
        ):
            text = remaining[: descriptor[16]].decode().rstrip(" ")
            remaining = remaining[descriptor[16] :]
            fields[descriptor[:11].rstrip(b"\0").decode()] = (
                str(int(float(text))) if text and descriptor[11:12] == b"N" else text
            )
        if row[:1] != b"*":
            records.append((index + 1, fields, shape))
    return records
