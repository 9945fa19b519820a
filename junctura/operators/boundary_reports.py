"""Data quality checks and summaries for boundary sources and the layers compiled from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from junctura.config import (
    LAYER_GROUPS,
    MIN_AREA,
    SERVICE_EXTENT,
    VALID_ZIP_PATTERN,
    ZIPS,
    Corners,
    LayerGroup,
)
from junctura.functions.geometry import perimeter
from junctura.functions.sql import (
    with_columns_evaluated_once,
    exprs,
    literal,
    map_lookup,
)
from junctura.kernels.overlaps import shared_areas
from junctura.operators.boundaries import (
    FEATURE_KEY,
    deduplicate_features,
    clean_rings_sql,
    with_layer_labels,
    with_priority_labels,
)
from junctura.operators.cover import CellCover
from junctura.operators.grid import find_crossing_segments
from junctura.operators.locate import FaceIndex, find_containing_shapes
from junctura.operators.overlay import (
    overlay,
    explode_ring_edges,
    root_tile_sql,
    measure_shared_borders,
)
from junctura.sources.scratch import materialize

_HAS_MIN_AREA = f"area >= {literal(MIN_AREA)}"
# Use two hashes to avoid collisions across billions of polygons. Ring sizes are included because hashing the
# geometry alone ignores where each ring ends.
_SHAPE_ID = "concat_ws(':', xxhash64(layer, geom), xxhash64(transform(geom, ring -> size(ring)), geom))"


def validate_features(source_features: DataFrame) -> DataFrame:
    """Return one row per source feature and ring or label ``fault``, validated in the source coordinates."""
    is_zip_layer = (
        f"layer IN ({', '.join(literal(layer.name) for layer in ZIPS.layers)})"
    )
    fault_conditions = {
        "no_geometry": "geom IS NULL OR forall(geom, ring -> ring IS NULL OR size(ring) = 0)",
        "open_ring": "exists(geom, ring -> NOT get(ring, 0) <=> try_element_at(ring, -1))",
        # Look for a third distinct point in two linear passes; array_distinct would be quadratic.
        "short_ring": """exists(
            transform(geom, ring -> filter(ring, p -> p != ring[0])), others -> forall(others, p -> p = others[0]))""",
        "repeated_vertex": "exists(geom, ring -> size(filter(ring, (p, i) -> p = get(ring, i + 1))) > 0)",
        "no_label": "label = ''",
        "bad_zip": f"{is_zip_layer} AND label != '' AND label NOT RLIKE {literal(VALID_ZIP_PATTERN)}",
    }
    faults_sql = ", ".join(
        f"IF({condition}, '{fault}', NULL)"
        for fault, condition in fault_conditions.items()
    )
    row_level_faults = source_features.selectExpr(
        *FEATURE_KEY, f"explode(array({faults_sql})) AS fault"
    ).filter("fault IS NOT NULL")

    # Layers differ in units and resolution, so each feature's grid size is about 32 times its mean edge length.
    closed = with_columns_evaluated_once(
        source_features, rings=clean_rings_sql(project=False)
    ).selectExpr(*FEATURE_KEY, "rings AS geom")
    gridded = with_columns_evaluated_once(
        closed, grid=f"32 * try_divide({perimeter('geom')}, size(flatten(geom)))"
    )
    crossings = find_crossing_segments(
        explode_ring_edges(gridded, *FEATURE_KEY, "grid"), "grid", by=FEATURE_KEY
    )
    return row_level_faults.union(
        crossings.selectExpr(*FEATURE_KEY, "'self_crossing'").distinct()
    )


def find_overlapping_features(features: DataFrame) -> DataFrame:
    """Find overlapping pairs of harmonized features within a layer, with the overlap as a fraction of the smaller one.

    Duplicate polygons are overlaid once. Pairs are derived from the faces covered by multiple polygons, so nearby
    features that do not overlap are never compared.
    """
    features = materialize(
        features.selectExpr(*FEATURE_KEY, "label", f"{_SHAPE_ID} AS shape_id", "geom")
    )
    shapes = features.groupBy("layer", "shape_id").agg(*exprs("first(geom) AS geom"))
    faces = (
        overlay(shapes, apart=["layer"])
        .filter("size(covers) > 0")
        .selectExpr("covers.shape_id AS shapes", "area")
    )
    partial_sums = faces.mapInArrow(
        shared_areas, "shape_p string, shape_q string, area double"
    )
    pairs = materialize(
        partial_sums.groupBy("shape_p", "shape_q")
        .agg(*exprs("sum(area) AS area"))
        .filter(_HAS_MIN_AREA)
    )
    # A self-pair gives the shape's own area, which is also the overlap between any two of its duplicates.
    shape_areas = pairs.filter("shape_p = shape_q").selectExpr(
        "shape_p AS shape_id", "area AS size"
    )
    for side in "pq":
        feature_struct = f"struct(layer, feature_id AS id, label, size) AS {side}"
        side_features = features.join(shape_areas, "shape_id").selectExpr(
            f"shape_id AS shape_{side}", feature_struct
        )
        pairs = pairs.join(side_features, f"shape_{side}")
    return pairs.filter("shape_p != shape_q OR p.id < q.id").selectExpr(
        "p.layer",
        "least(p.id, q.id) AS feature_a",
        "greatest(p.id, q.id) AS feature_b",
        "area",
        "least(1D, area / least(p.size, q.size)) AS share",
        "p.label = q.label AS same_label",
    )


def build_region_zip_crosswalk(index: FaceIndex) -> DataFrame:
    """Compute the intersection area of each named region and ZIP code, and flag each ZIP code's main region."""
    intersections = index.faces.groupBy("region", "zip_code").agg(
        *exprs("sum(area) AS area")
    )
    # Compare areas in whole square feet. The epsilon stops floating-point error from flooring an integer down by one.
    is_main = "row_number() OVER (PARTITION BY zip_code ORDER BY floor(area + 1e-6) DESC, region) = 1"
    return (
        intersections.selectExpr(
            "*",
            "sum(area) OVER (PARTITION BY region) AS of_region",
            "sum(area) OVER (PARTITION BY zip_code) AS of_zip",
        )
        .filter(f"region != '' AND zip_code != '' AND {_HAS_MIN_AREA}")
        .selectExpr(
            "region AS reg_name",
            "zip_code",
            "area",
            "area / of_region AS share_of_region",
            "area / of_zip AS share_of_zip",
            f"{is_main} AS is_main",
        )
    )


def find_adjacent_regions(index: FaceIndex, min_border_ft: float = 1.0) -> DataFrame:
    """Return the pairs of named regions that share a border, with the border length."""
    borders = measure_shared_borders(index.faces.filter("region != ''"), "region")
    return borders.filter(f"length >= {literal(min_border_ft)}").toDF(
        "region_a", "region_b", "border_ft"
    )


def compute_tile_coverage(
    features: DataFrame, tile_ft: float, extent: Corners = SERVICE_EXTENT
) -> DataFrame:
    """Compute each square tile's area inside the extent, and its region and ZIP code coverage within that area."""
    ring = literal([{"x": x, "y": y} for x, y in (*extent, extent[0])])
    # Add the extent to the overlay as a polygon, so that tiles with no source coverage are reported too.
    extent_query = f"SELECT 'extent' AS layer, array({ring}) AS geom, 0L AS feature_id, '' AS label"
    polygons = deduplicate_features(features, LAYER_GROUPS).unionByName(
        features.sparkSession.sql(extent_query)
    )
    faces = overlay(polygons, window=extent, tile_ft=tile_ft).filter("in_window")
    index = FaceIndex.of(
        with_priority_labels(with_layer_labels(faces, LAYER_GROUPS), LAYER_GROUPS),
        ["region", "zip_code"],
    )

    def total_area_sql(name: str, condition: str) -> str:
        area = f"sum(IF({condition}, area, 0D))"
        return f"IF({area} < {literal(MIN_AREA)}, 0D, {area}) AS {name}_area"

    return (
        index.without_specks()
        .faces.groupBy(
            *exprs(*(f"{root_tile_sql(axis, tile_ft)} AS tile_{axis}" for axis in "xy"))
        )
        .agg(
            *exprs(
                total_area_sql("extent", "true"),
                total_area_sql("region", "region != ''"),
                total_area_sql("zip", "zip_code != ''"),
            )
        )
        .filter("extent_area > 0")
    )


def build_source_cover(
    features: DataFrame, layer_groups: Sequence[LayerGroup] = LAYER_GROUPS
) -> CellCover:
    """Build a cell cover for looking up the source features that contain a point."""
    return FaceIndex.of(
        overlay(deduplicate_features(features, layer_groups)), ["covers"]
    ).cover()


def find_label_conflicts(
    junctions: DataFrame,
    source_cover: CellCover,
    layer_groups: Sequence[LayerGroup] = LAYER_GROUPS,
) -> DataFrame:
    """Return each junction and layer whose label conflicts with the highest-priority layer of the same kind there."""
    layer_metadata = {
        layer.name: {"kind": layer.kind, "rank": rank}
        for group in layer_groups
        for rank, layer in enumerate(group.layers)
    }
    priority_window = "OVER (PARTITION BY xstr_id, source.kind ORDER BY source.rank)"
    return (
        find_containing_shapes(junctions, source_cover)
        .filter("label IS NOT NULL")
        .groupBy("xstr_id", "layer")
        .agg(*exprs("min(label) AS label"))
        .selectExpr(
            "*",
            f"{map_lookup(layer_metadata, 'struct<kind: string, rank: int>', 'layer')} AS source",
        )
        .selectExpr(
            "xstr_id",
            "layer AS other_layer",
            "source.kind",
            f"first(layer) {priority_window} AS winner_layer",
            f"first(label) {priority_window} AS winner_label",
            "label AS other_label",
        )
        .filter("other_label != winner_label")
    )
