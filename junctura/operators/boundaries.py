"""Merge overlapping boundary sources into one region layer and one ZIP layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from junctura.config import (
    EXTENT_MARGIN,
    LAYER_GROUPS,
    MIN_AREA,
    SERVICE_EXTENT,
    Corners,
    LayerGroup,
)
from junctura.functions.geometry import (
    POLYGON_TYPE,
    bounds,
    close_ring,
    is_finite,
    perimeter,
    signed_area,
)
from junctura.functions.projection import WGS84_SRID, STATE_PLANE
from junctura.functions.sql import (
    with_columns_evaluated_once,
    exprs,
    literal,
    map_lookup,
)
from junctura.operators.locate import _CONTAINING_SHAPES_SQL, FaceIndex, without_specks
from junctura.operators.overlay import covered_faces, dissolve, overlay

FEATURE_KEY = ["layer", "feature_id"]


class CompiledBoundaryLayer(NamedTuple):
    """A layer group's overlay faces, each with its highest-priority label."""

    family: LayerGroup
    settled: DataFrame

    def polygons(self) -> DataFrame:
        """Dissolve the faces into non-overlapping multipart polygons, one per label."""
        label_column = self.family.area_column
        labelled = self.settled.selectExpr(
            f"{self.family.point_column} AS {label_column}", "pieces"
        )
        return filter_by_min_area(
            dissolve(labelled.filter(f"{label_column} IS NOT NULL"), [label_column])
        )

    def faces(self) -> DataFrame:
        """Return the faces without the labels whose area is too small to produce a polygon."""
        return without_specks(self.settled, [self.family.point_column])


def union_source_layers(
    tables: Mapping[str, DataFrame], layer_groups: Sequence[LayerGroup] = LAYER_GROUPS
) -> DataFrame:
    """Union all layers as ``layer, feature_id, label, srid, geom``, in their source coordinates.

    Numeric labels are truncated to integers and cast to strings. A missing label or label column becomes ''.
    """
    dfs = []
    layers = [layer for group in layer_groups for layer in group.layers]
    for table in dict.fromkeys(layer.table for layer in layers):
        dtypes = dict(tables[table].dtypes)
        string_exprs = {
            name: name if dtype == "string" else f"string(try_cast({name} AS bigint))"
            for name, dtype in dtypes.items()
        }
        label_exprs = {
            literal(layer.name): string_exprs.get(layer.column, "''")
            for layer in layers
            if layer.table == table
        }
        label_sql = (
            "CASE layer "
            + " ".join(f"WHEN {name} THEN {expr}" for name, expr in label_exprs.items())
            + " END"
        )
        df = tables[table].filter(f"layer IN ({', '.join(label_exprs)})")
        dfs.append(
            df.selectExpr(
                *FEATURE_KEY, f"coalesce({label_sql}, '') AS label", "srid", "geom"
            )
        )
    return reduce(DataFrame.union, dfs)


def clean_rings_sql(project: bool) -> str:
    """Build SQL that closes each ring of ``geom`` and drops vertices missing a coordinate, preserving ring order."""
    points = f"filter(ring, p -> {is_finite('p.x', 'p.y')})"
    if project:
        points = (
            f"IF(srid = {WGS84_SRID}, {STATE_PLANE.project_points('ring')}, {points})"
        )
    rings = f"transform(transform(geom, ring -> coalesce({points}, array())), ring -> {close_ring('ring')})"
    return f"coalesce({rings}, CAST(array() AS {POLYGON_TYPE}))"


def project_features(features: DataFrame) -> DataFrame:
    """Project ``geom`` to State Plane coordinates, close its rings and drop ``srid``."""
    return with_columns_evaluated_once(
        features, _geom=clean_rings_sql(project=True)
    ).selectExpr("* EXCEPT (srid, geom, _geom)", "_geom AS geom")


def harmonize_features(
    features: DataFrame, layer_groups: Sequence[LayerGroup] = LAYER_GROUPS
) -> DataFrame:
    """Return projected source features as ``layer, feature_id, priority, label, geom``. Priority 1 is the highest."""
    priorities = {
        layer.name: priority
        for group in layer_groups
        for priority, layer in enumerate(group.layers, start=1)
    }
    ranked = features.selectExpr(
        *FEATURE_KEY,
        f"{map_lookup(priorities, 'int', 'layer')} AS priority",
        "label",
        "srid",
        "geom",
    )
    return project_features(ranked.filter("priority IS NOT NULL"))


def deduplicate_features(
    features: DataFrame, layer_groups: Sequence[LayerGroup]
) -> DataFrame:
    """Return one row per layer and distinct polygon, with its minimum valid ``label``, or NULL if it has none.

    All duplicates of a feature are removed here, before their edges are partitioned by tile.
    """
    prefixes = {
        layer.name: layer.required_prefix
        for group in layer_groups
        for layer in group.layers
    }
    is_valid_label = (
        f"label != '' AND startswith(label, {map_lookup(prefixes, 'string', 'layer')})"
    )
    return (
        features.filter(f"layer IN ({', '.join(map(literal, prefixes))})")
        .groupBy("layer", "geom")
        .agg(
            *exprs(
                "min(feature_id) AS feature_id",
                f"min(IF({is_valid_label}, label, NULL)) AS label",
            )
        )
    )


def with_layer_labels(
    faces: DataFrame, layer_groups: Sequence[LayerGroup]
) -> DataFrame:
    """Add one column per layer: its minimum valid label, '' if it has none, or NULL if it does not cover the face."""
    label_exprs = {
        layer.name: f"""IF(array_contains(covers.layer, {literal(layer.name)}),
            coalesce(array_min(filter(covers, c -> c.layer = {literal(layer.name)}).label), ''), NULL)"""
        for group in layer_groups
        for layer in group.layers
    }
    return with_columns_evaluated_once(faces, **label_exprs)


def overlay_layers(
    features: DataFrame, layer_groups: Sequence[LayerGroup], extent: Corners = ()
) -> DataFrame:
    """Split harmonized features into disjoint faces with a label column for each layer."""
    return with_layer_labels(
        overlay(deduplicate_features(features, layer_groups), window=extent),
        layer_groups,
    )


def priority_label_sql(layer_group: LayerGroup) -> str:
    """Build SQL for the first non-empty layer label plus its suffix, defaulting to '' if any layer covers the face."""
    suffixed_labels = [
        f"concat(nullif({layer.name}, ''), {literal(layer.suffix)})"
        for layer in layer_group.layers
    ]
    return f"coalesce({', '.join([*suffixed_labels, *(layer.name for layer in layer_group.layers)])})"


def with_priority_labels(
    faces: DataFrame, layer_groups: Sequence[LayerGroup]
) -> DataFrame:
    """Add each layer group's highest-priority label as its point column, or NULL outside the extent."""
    return faces.selectExpr(
        "*",
        *(
            f"IF(in_window, {priority_label_sql(group)}, NULL) AS {group.point_column}"
            for group in layer_groups
        ),
    )


def build_resolved_faces(
    features: DataFrame,
    layer_groups: Sequence[LayerGroup],
    extent: Corners = SERVICE_EXTENT,
) -> DataFrame:
    """Overlay harmonized features and resolve each face to the highest-priority label in each layer group."""
    return with_priority_labels(
        overlay_layers(features, layer_groups, extent), layer_groups
    )


def filter_by_min_area(polygons: DataFrame) -> DataFrame:
    """Keep the dissolved polygons with an area of at least ``MIN_AREA``."""
    return polygons.filter(f"{signed_area('geom')} >= {literal(MIN_AREA)}")


def measure_polygons(polygons: DataFrame, *extra_exprs: str) -> DataFrame:
    """Replace the ``geom`` of dissolved polygons with its ``area``, ``perimeter``, bounds and any ``extra_exprs``."""
    measure_exprs = (
        f"{signed_area('geom')} AS area",
        f"{perimeter('geom')} AS perimeter",
    )
    return polygons.selectExpr(
        "* EXCEPT (geom)", *measure_exprs, *bounds("geom"), *extra_exprs
    )


def select_family_faces(faces: DataFrame, layer_group: LayerGroup) -> DataFrame:
    """Select the face columns needed to label points with one layer group."""
    return faces.select(
        "tile_size", "tile_x", "tile_y", layer_group.point_column, "area", "pieces"
    )


def compile_layer(
    features: DataFrame, layer_group: LayerGroup, extent: Corners = SERVICE_EXTENT
) -> CompiledBoundaryLayer:
    """Merge a group's layers by priority, clipped to the extent."""
    return CompiledBoundaryLayer(
        layer_group,
        select_family_faces(
            build_resolved_faces(features, [layer_group], extent), layer_group
        ),
    )


def index_features(
    features: DataFrame,
    layer_groups: Sequence[LayerGroup],
    extent: Corners = SERVICE_EXTENT,
) -> FaceIndex:
    """Build an index that labels points as the compiled layers would, without tracing their boundaries."""
    faces = build_resolved_faces(features, layer_groups, extent)
    return FaceIndex.of(
        faces, [group.point_column for group in layer_groups]
    ).without_specks()


def overlay_finished_layers(layers: Mapping[LayerGroup, DataFrame]) -> DataFrame:
    """Overlay finished, projected layers into faces with each group's minimum covering label. NULL is treated as ''."""
    dfs = [
        layer.selectExpr(
            f"{literal(group.name)} AS family",
            f"coalesce({group.area_column}, '') AS label",
            "geom",
        )
        for group, layer in layers.items()
    ]
    records = (
        reduce(DataFrame.union, dfs)
        .distinct()
        .selectExpr("*", "xxhash64(geom) AS record")
    )
    label_exprs = {
        group.point_column: f"array_min(filter(covers, c -> c.family = {literal(group.name)}).label)"
        for group in layers
    }
    return with_columns_evaluated_once(overlay(records), **label_exprs)


def label_by_finished_polygons(
    points: DataFrame,
    finished_faces: DataFrame,
    layer_groups: Sequence[LayerGroup] = LAYER_GROUPS,
) -> DataFrame:
    """For each layer group, assign each point the minimum label of the finished polygons that strictly contain it."""
    points = points.drop(*(group.point_column for group in layer_groups))
    located_points = FaceIndex.of(finished_faces, ["covers"]).cover().with_sides(points)
    label_exprs = [
        f"array_min(filter(_held, shape -> shape.family = {literal(group.name)}).label) AS {group.point_column}"
        for group in layer_groups
    ]
    return located_points.selectExpr(
        "* EXCEPT (_sides)", f"{_CONTAINING_SHAPES_SQL} AS _held"
    ).selectExpr(*points.columns, *label_exprs)


def clip_features(
    features: DataFrame, key_columns: Sequence[str], extent: Corners = SERVICE_EXTENT
) -> DataFrame:
    """Return the faces covered by each key's features, split along the extent and flagged ``in_window`` inside it."""
    return covered_faces(features, key_columns, extent)


def dissolve_labels(features: DataFrame) -> DataFrame:
    """Dissolve features into one multipart polygon per ``layer`` and ``label``."""
    shapes = features.groupBy("layer", "label", "geom").agg(
        *exprs("min(feature_id) AS feature_id")
    )
    return filter_by_min_area(
        dissolve(covered_faces(shapes, ["layer", "label"]), ["layer", "label"])
    )


def extent_polygons(boxes: DataFrame, margin: float = EXTENT_MARGIN) -> DataFrame:
    """Add ``geom``: the box ``lon_min .. lat_max`` padded by a fraction of its span, with its corners projected."""
    west, south = (
        f"{axis}_min - ({axis}_max - {axis}_min) * {literal(margin)}"
        for axis in ("lon", "lat")
    )
    east, north = (
        f"{axis}_max + ({axis}_max - {axis}_min) * {literal(margin)}"
        for axis in ("lon", "lat")
    )
    corners = (
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    )
    ring = "array(" + ", ".join(f"struct({x} AS x, {y} AS y)" for x, y in corners) + ")"
    return with_columns_evaluated_once(
        boxes, geom=f"array({STATE_PLANE.project_points(ring)})"
    )
