"""Jobs that load, validate, clean and compile the boundary layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from junctura.config import LAYER_GROUPS, MIN_AREA, REGIONS, ZIPS, LayerGroup
from junctura.functions.geometry import bounds, perimeter, signed_area
from junctura.functions.sql import exprs, literal
from junctura.operators import boundaries, boundary_cleaning, boundary_reports, overlay
from junctura.operators.boundaries import (
    FEATURE_KEY,
    measure_polygons,
    filter_by_min_area,
)
from junctura.operators.lines import get_node_positions
from junctura.plans import common
from junctura.plans.common import (
    load_boundary_features,
    load_boundary_sources,
    compiled_table_name,
    store_deliveries,
)
from junctura.session import run_concurrently
from junctura.sources import shapefiles
from junctura.sources.scratch import materialize, resolve_output_folder, scratch_scope
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import Warehouse, publish_table

_HAS_MIN_AREA = f"area >= {literal(MIN_AREA)}"


def boundary_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder_srids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Ingest delivered polygon shapefiles into one table, quarantining invalid deliveries.

    Reads the ``boundary_files`` table or, given the SRID of each layer, ``<data_dir>/<layer>/*.shp``.
    """
    with scratch_scope():
        if folder_srids is None:
            deliveries = shapefiles.decode_boundary_table(
                Inputs(spark, data_dir)["boundary_files"]
            )
        else:
            deliveries = shapefiles.decode_boundary_folder(
                spark, data_dir, folder_srids
            )
        records = store_deliveries(deliveries, Warehouse(spark, output))
    with_counts = records.selectExpr(
        "*", "size(geom) AS n_rings", "size(flatten(geom)) AS n_vertices"
    )
    return overlay.with_area(
        boundaries.project_features(with_counts), ["file_id", "record_no"]
    ).drop("geom")


def layer_harmonize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project the eight layers, write them as one table with a single label column, and return each feature's area."""
    stored = publish_table(
        load_boundary_features(Inputs(spark, data_dir)), output, "boundaries"
    )
    return overlay.with_area(stored, FEATURE_KEY).drop("geom")


def boundary_validity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report invalid rings and unusable labels in the source features."""
    sources = load_boundary_sources(Inputs(spark, data_dir))
    with scratch_scope():
        return publish_table(
            boundary_reports.validate_features(sources), output, "boundary_faults"
        )


def layer_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping features within each source layer."""
    return boundary_reports.find_overlapping_features(
        load_boundary_features(Inputs(spark, data_dir))
    )


def extent_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extract extent for each way: its bounding box plus a margin, in projected coordinates."""
    way_nodes, nodes = Inputs(spark, data_dir).several("way_nodes", "nodes")
    bbox_aggs = exprs(
        *(
            f"{agg}({axis}) AS {axis}_{agg}"
            for agg in ("min", "max")
            for axis in ("lon", "lat")
        )
    )
    bboxes = (
        way_nodes.join(get_node_positions(nodes), "node_id")
        .groupBy("way_id")
        .agg(*bbox_aggs)
    )
    return boundaries.extent_polygons(bboxes).selectExpr(
        "way_id", f"{signed_area('geom')} AS area", *bounds("geom")
    )


def clip_boundaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every feature clipped to the service extent, and return its area, retained share and bounds."""
    key = [*FEATURE_KEY, "label"]
    faces = boundaries.clip_features(
        load_boundary_features(Inputs(spark, data_dir)), key
    )
    stored = publish_table(
        filter_by_min_area(overlay.dissolve(faces.filter("in_window"), key)),
        output,
        "clipped_boundaries",
    )
    shares = faces.groupBy(*key).agg(
        *exprs("try_divide(sum(IF(in_window, area, 0D)), sum(area)) AS kept_share")
    )
    return (
        measure_polygons(stored)
        .join(shares, key)
        .select(*key, "area", "kept_share", "x_min", "y_min", "x_max", "y_max")
    )


def clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area each layer covers inside and outside the service extent."""
    features = boundaries.deduplicate_features(
        load_boundary_features(Inputs(spark, data_dir)), LAYER_GROUPS
    )
    return (
        boundaries.clip_features(features, ["layer"])
        .groupBy("layer")
        .agg(
            *exprs(
                "sum(IF(in_window, area, 0D)) AS area_inside",
                "sum(IF(in_window, 0D, area)) AS area_outside",
            )
        )
    )


def overlay_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the city and county overlay as disjoint labelled polygons, and return the area per label combination."""
    layers = [layer.name for layer in REGIONS.layers]
    tile_columns = ["tile_size", "tile_x", "tile_y"]
    with scratch_scope():
        faces = boundaries.overlay_layers(
            load_boundary_features(Inputs(spark, data_dir), [REGIONS]), [REGIONS]
        )
        polygons = overlay.dissolve(
            faces.filter("size(covers) > 0").fillna("", layers),
            [*layers, *tile_columns],
        )
        stored = publish_table(
            polygons.filter("size(geom) > 0").drop(*tile_columns),
            output,
            "overlay_pieces",
        )
    return (
        stored.groupBy(*layers)
        .agg(*exprs(f"sum({signed_area('geom')}) AS area"))
        .filter(_HAS_MIN_AREA)
    )


def _priorities(inputs: Inputs, family: LayerGroup) -> DataFrame:
    layers = [layer.name for layer in family.layers]
    faces = boundaries.build_resolved_faces(
        load_boundary_features(inputs, [family]), [family]
    )
    return (
        faces.filter(f"{family.point_column} IS NOT NULL")
        .fillna("", layers)
        .groupBy(*exprs(*layers, f"{family.point_column} AS {family.area_column}"))
        .agg(*exprs("sum(area) AS area"))
        .filter(_HAS_MIN_AREA)
    )


def region_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved region name and area for each combination of city and county labels in the extent."""
    return _priorities(Inputs(spark, data_dir), REGIONS)


def zip_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved ZIP code and area for each combination of usable postal labels in the extent."""
    return _priorities(Inputs(spark, data_dir), ZIPS)


def dissolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve features by layer and label, and count the parts and holes of each result."""
    polygons = boundaries.dissolve_labels(
        load_boundary_features(Inputs(spark, data_dir))
    )
    n_parts = f"size(filter(geom, outline -> {signed_area('array(outline)')} > 0))"
    return polygons.selectExpr(
        "layer",
        "label",
        f"bigint({n_parts}) AS n_parts",
        "size(geom) - n_parts AS n_holes",
    )


def dissolve_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one multipart polygon per layer and label, and return its feature count, area and perimeter."""
    features = load_boundary_features(Inputs(spark, data_dir))
    key = ["layer", "label"]
    with scratch_scope():
        stored = publish_table(
            boundaries.dissolve_labels(features), output, "dissolved_layers"
        )
    counts = features.groupBy(*key).agg(*exprs("count(*) AS n_features"))
    return counts.join(measure_polygons(stored), key).select(
        *key, "n_features", "area", "perimeter"
    )


def _compile_and_store_layer(
    inputs: Inputs, warehouse: Warehouse, family: LayerGroup
) -> DataFrame:
    with scratch_scope(), warehouse.commit() as txn:
        layer, txn.notes["origin"] = run_concurrently(
            inputs.spark,
            lambda: boundaries.compile_layer(
                load_boundary_features(inputs, [family]), family
            ),
            lambda: inputs.fingerprints(common.layer_table_names([family])),
        )
        common.store_layer(layer, txn)
    return warehouse.read(compiled_table_name(family))


def compile_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the city and county layers by priority into one clipped polygon per region name, and measure them."""
    return measure_polygons(
        _compile_and_store_layer(
            Inputs(spark, data_dir), Warehouse(spark, output), REGIONS
        )
    )


def compile_zips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the postal layers by priority into one clipped polygon per ZIP code, and measure them."""
    return measure_polygons(
        _compile_and_store_layer(
            Inputs(spark, data_dir), Warehouse(spark, output), ZIPS
        )
    )


def boundary_shapefile_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the compiled region and ZIP layers as polygon shapefiles, then read them back and measure the polygons.

    Existing files in ``region_shapefiles`` and ``zip_shapefiles`` are archived to ``old`` and replaced. Layers already
    stored at the output location are not recompiled.
    """
    inputs = Inputs(spark, data_dir, output)
    warehouse = Warehouse(spark, output)

    def get_or_compile_polygons(family: LayerGroup) -> DataFrame:
        if (stored := inputs.result(compiled_table_name(family))) is not None:
            return stored
        return boundaries.compile_layer(
            load_boundary_features(inputs, [family]), family
        ).polygons()

    def export_layer(family: LayerGroup) -> DataFrame:
        with scratch_scope(), common.layer_folder(
            warehouse, family
        ).replace() as folder:
            shapefiles.ShapefileSink(spark, folder).write_result(
                partial(get_or_compile_polygons, family), family.name
            )
        loaded = common.load_finished_layer(warehouse, warehouse.location, family)
        return loaded.selectExpr(
            f"'{family.name}' AS family", f"{family.area_column} AS label", "geom"
        )

    regions, zips = run_concurrently(
        spark, *(partial(export_layer, family) for family in LAYER_GROUPS)
    )
    metric_exprs = (
        f"-{signed_area('geom')} AS area",
        f"{perimeter('geom')} AS perimeter",
    )
    return regions.union(zips).selectExpr("family", "label", *metric_exprs)


def region_zip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlaps between regions and ZIP areas, with the primary region of each ZIP code."""
    return boundary_reports.build_region_zip_crosswalk(
        *common.load_boundary_indexes(Inputs(spark, data_dir))
    )


def region_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent regions, so that a search can fall back to a neighbouring city."""
    return boundary_reports.find_adjacent_regions(
        *common.load_boundary_indexes(Inputs(spark, data_dir), [REGIONS])
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, tile_ft: float = 52800.0
) -> DataFrame:
    """Compute the sources' region and ZIP code coverage of the service extent per tile (ten miles by default)."""
    return boundary_reports.compute_tile_coverage(
        load_boundary_features(Inputs(spark, data_dir)), tile_ft
    )


def simplify_boundaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance_ft: float = 25.0,
) -> DataFrame:
    """Write the features with their rings simplified within the tolerance, and return the retained vertices."""
    simplified = boundary_cleaning.simplify(
        load_boundary_features(Inputs(spark, data_dir)), tolerance_ft
    )
    return (
        publish_table(simplified, output, "simplified_boundaries")
        .selectExpr(
            *FEATURE_KEY, "posexplode(arrays_zip(vertex_nos, geom)) AS (i, ring)"
        )
        .selectExpr(
            *FEATURE_KEY,
            "i + 1 AS ring_no",
            "inline(arrays_zip(ring.vertex_nos, ring.geom)) AS (vertex_no, p)",
        )
        .selectExpr("* EXCEPT (p)", "p.*")
    )


def conflate_boundaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance_ft: float = 5.0,
) -> DataFrame:
    """Snap less trusted layers to more trusted ones, absorb the remaining slivers and compile both layer groups.

    Writes ``snapped_boundaries`` and ``conflated_layers``, and returns each polygon's metrics and absorbed sliver area.
    """
    output = resolve_output_folder(spark, output)
    key = ["family", "label"]
    snapped = boundary_cleaning.snap_layers(
        load_boundary_features(Inputs(spark, data_dir)), tolerance_ft
    )
    faces = materialize(
        boundary_cleaning.absorb_slivers(
            publish_table(snapped, output, "snapped_boundaries"), tolerance_ft
        )
    )
    stored = publish_table(
        filter_by_min_area(overlay.dissolve(faces, key)), output, "conflated_layers"
    )
    absorbed_areas = faces.groupBy(*key).agg(
        *exprs("sum(IF(absorbed, area, 0D)) AS absorbed_area")
    )
    metrics = measure_polygons(stored, "bigint(size(geom)) AS n_rings")
    return metrics.join(absorbed_areas, key).select(
        *key, "area", "perimeter", "n_rings", "absorbed_area"
    )


def conflate_zip_surveys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance_ft: float = 5.0,
) -> DataFrame:
    """Conflate the separately digitized postal districts in ``zip_surveys`` into one layer, ``survey_layer``.

    Returns each ZIP code's area, perimeter and ring count, both with and without conflation.
    """
    features = boundaries.harmonize_features(
        boundaries.union_source_layers(
            {"zip_areas": Inputs(spark, data_dir)["zip_surveys"]}, [ZIPS]
        ),
        [ZIPS],
    )

    def conflate() -> DataFrame:
        snapped = materialize(
            boundary_cleaning.snap_layers(features, tolerance_ft, [ZIPS])
        )
        faces = boundary_cleaning.absorb_slivers(
            snapped, tolerance_ft, [ZIPS]
        ).withColumnRenamed("label", "zip_code")
        return publish_table(
            filter_by_min_area(overlay.dissolve(faces, ["zip_code"])),
            output,
            "survey_layer",
        )

    conflated, raw = run_concurrently(
        spark, conflate, lambda: boundaries.compile_layer(features, ZIPS).polygons()
    )
    metrics = ["area", "perimeter", "n_rings"]
    after, before = (
        measure_polygons(layer, "size(geom) AS n_rings").select("zip_code", *metrics)
        for layer in (conflated, raw)
    )
    return after.join(
        before.toDF("zip_code", *(f"raw_{name}" for name in metrics)),
        "zip_code",
        "full",
    )
