"""Jobs that build and publish the intersection table for address search."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from junctura.config import EXTENT_MARGIN, SERVICE_BOX, Box
from junctura.functions.sql import exprs
from junctura.operators import export, names
from junctura.operators.export import (
    EXPORT_COLUMNS,
    PLACE_COLUMNS,
    to_search_schema,
    with_flat_point,
    with_row_numbers,
)
from junctura.operators.junctions import PAIR_KEY
from junctura.operators.locate import label_points
from junctura.operators.ordering import cluster_spatially
from junctura.plans import common, edits, labels
from junctura.plans.common import (
    CROSS_STREETS,
    boundary_covers,
    get_labelled_pairs,
    named_pairs,
)
from junctura.plans.feed_run import (
    EXPORT,
    EXPORT_SOURCES,
    REJECTED_NAMES,
    FeedRun,
    store_export,
)
from junctura.session import run_concurrently
from junctura.sources import catalog, shapefiles, snapshots
from junctura.sources.fixed_folder import FixedFolder
from junctura.sources.scratch import materialize, scratch_scope
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import Warehouse


def intersection_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reuse_layers: bool = False,
    box: Box = SERVICE_BOX,
) -> DataFrame:
    """Run the full pipeline from map tables, name rules and boundary layers to the export, resuming if interrupted."""
    return with_flat_point(
        FeedRun(spark, data_dir, output, reuse_layers, box.extent(EXTENT_MARGIN)).run()
    )


def export_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled cross streets in the search schema, before IDs are assigned."""
    return with_flat_point(
        to_search_schema(get_labelled_pairs(Inputs(spark, data_dir))).drop(*PAIR_KEY)
    )


def serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential export ID of each cross street."""
    numbered, _ = with_row_numbers(
        common.plain_pairs(Inputs(spark, data_dir)).select(*PAIR_KEY)
    )
    return numbered.select("INTERSECTI", *PAIR_KEY)


def _read_export_with_pair_keys(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(EXPORT_SOURCES)
        .select("INTERSECTI", *PAIR_KEY)
        .join(warehouse.read(EXPORT), "INTERSECTI")
    )


def export_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the export from the stored cross streets, and return the mapping from each export ID to its source.

    Stored cross streets must include name parts, region and ZIP code. If none match these inputs, they are built first.
    """
    inputs = Inputs(spark, data_dir, output)
    warehouse = Warehouse(spark, output)
    if (pairs := inputs.result(CROSS_STREETS)) is None:
        pairs = common.store_pairs(
            inputs, warehouse, lambda: get_labelled_pairs(inputs)
        )
    with scratch_scope(), warehouse.commit(origin=common.origin(inputs)) as txn:
        store_export(pairs, txn, *PLACE_COLUMNS)
    return warehouse.read(EXPORT_SOURCES)


def feed_catch_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally apply the map edits and boundary deliveries to a stored run, and republish its export.

    The result equals a full run on the edited map and the extended layers. If no run is stored for these inputs,
    the full pipeline runs first.
    """
    warehouse = Warehouse(spark, output)
    bootstrap_jobs = (
        [intersection_feed]
        if Inputs(spark, data_dir, output).result(EXPORT) is None
        else []
    )
    for job in [
        *bootstrap_jobs,
        edits.cross_streets_refresh,
        labels.relabel_after_delivery,
        export_table,
    ]:
        with scratch_scope():
            job(spark, data_dir, warehouse.location)
    return with_flat_point(Warehouse(spark, warehouse.location).read(EXPORT))


def _build_export(labelled: DataFrame) -> DataFrame:
    return export.numbered_export(labelled)[0].selectExpr(*EXPORT_COLUMNS)


def table_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Overwrite the ``intersections`` table with the export, built without keeping intermediate stages.

    If ``table`` is set, the export is registered under that name in the session catalog, for ``spark.table`` and SQL.
    """
    warehouse = Warehouse(spark, output)
    publish = (
        partial(catalog.publish_as, warehouse, view=table)
        if table
        else warehouse.replace
    )
    with scratch_scope():
        return with_flat_point(
            publish(
                "intersections",
                _build_export(get_labelled_pairs(Inputs(spark, data_dir))),
            )
        )


def _build_edited_pairs(inputs: Inputs) -> DataFrame:
    return common.build_named_pairs(
        common.settled(common.load_edited_map(inputs)[0]), inputs
    )


def build_edited_export(inputs: Inputs) -> DataFrame:
    """Build the full export from the map with all edits applied."""
    pairs, covers = run_concurrently(
        inputs.spark,
        lambda: _build_edited_pairs(inputs),
        lambda: boundary_covers(inputs),
    )
    return _build_export(label_points(pairs, covers))


def export_folder(warehouse: Warehouse) -> FixedFolder:
    """Return the folder from which the search index reads the shapefiles."""
    return FixedFolder(
        warehouse.spark, warehouse.location, "intersection_shapefiles", "intersection"
    )


def _publish_shapefiles(
    warehouse: Warehouse, make_export: Callable[[], DataFrame], date: str = ""
) -> DataFrame:
    """Replace the published shapefiles and read them back. The export is built only if it can be written."""
    destination = export_folder(warehouse)
    with scratch_scope(), destination.replace(
        datetime.date.fromisoformat(date) if date else None
    ) as folder:
        shapefiles.ShapefileSink(warehouse.spark, folder).write_result(
            make_export, destination.stem
        )
    return with_flat_point(
        shapefiles.read_points(warehouse.spark, destination.path, export.FIELD_TYPES)
    )


def shapefile_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date: str = "",
    with_edits: bool = False,
) -> DataFrame:
    """Publish an export as shapefiles in ``intersection_shapefiles``, archiving the previous one to ``old`` by month.

    Uses the stored export for these inputs or builds one; ``with_edits`` exports the edited map instead.
    ``date`` is the export date as YYYY-MM-DD and defaults to today. Returns the contents of the published files.
    """
    inputs = Inputs(spark, data_dir, output)

    def make_export() -> DataFrame:
        export_df = build_edited_export(inputs) if with_edits else inputs.result(EXPORT)
        return (
            _build_export(get_labelled_pairs(inputs))
            if export_df is None
            else export_df
        )

    return _publish_shapefiles(Warehouse(spark, output), make_export, date)


def shapefile_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the point shapefiles for the search index with today's export, and return their contents."""
    return shapefile_publish(spark, data_dir, output)


def feed_map_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boundary_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline from the map and name rules to the published shapefiles, and return their contents.

    Rerun after loading a newer map: the job detects the change and reuses nothing from the previous map. The
    boundary sources, optionally read from ``boundary_dir``, are needed only until their layers are stored.
    """
    pipeline = FeedRun(spark, data_dir, output, boundary_dir=boundary_dir)
    return _publish_shapefiles(pipeline.warehouse, pipeline.run)


def feed_rule_change(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Reapply the input ``name_rules`` to a stored run, and return the name changes for each side of a pair.

    The cross streets, export and ``rejected_names`` are updated in one transaction. IDs, positions and labels are kept.
    """
    inputs = Inputs(spark, data_dir, output)
    warehouse = Warehouse(spark, output)
    pairs = warehouse.read(CROSS_STREETS)
    published = _read_export_with_pair_keys(warehouse)
    raw_names = names.distinct_pair_names(
        pairs.select(*PAIR_KEY).union(warehouse.read(EXPORT_SOURCES).select(*PAIR_KEY))
    )
    with scratch_scope(), warehouse.commit() as txn:
        dictionary = materialize(
            names.name_dictionary(raw_names, common.load_rule_book(inputs))
        )
        renamed = materialize(names.attach_parts(published, dictionary))
        rejected = dictionary.filter(names.HAS_PARSE_ERROR)
        txn.replace_all(
            **{REJECTED_NAMES: rejected, "name_changes": export.part_changes(renamed)}
        )
        for table_name, df in (
            (
                CROSS_STREETS,
                cluster_spatially(names.attach_parts(pairs, dictionary), PAIR_KEY),
            ),
            (EXPORT, export.with_new_parts(renamed).orderBy("INTERSECTI")),
        ):
            fingerprints = inputs.origin_of(table_name) | inputs.fingerprints(
                ["name_rules"]
            )
            txn.notes = warehouse.notes(table_name) | {
                "origin": fingerprints,
                "made_from": None,
            }
            txn.replace(table_name, df)
    return warehouse.read("name_changes")


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dumped_on: str = "2023-12-31",
    edits_published_on: tuple[str, ...] = ("2024-03-31", "2024-03-31"),
) -> DataFrame:
    """Publish a snapshot of the map dump's export, then of the edited map's on each date, and summarise all snapshots.

    Snapshots are stored by month, and republishing a month overwrites only that month.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    with scratch_scope():
        covers, *versions = run_concurrently(
            spark,
            *(
                partial(task, inputs)
                for task in (boundary_covers, named_pairs, _build_edited_pairs)
            ),
        )
        unedited, edited = run_concurrently(
            spark,
            *(
                partial(_build_export, label_points(pairs, covers))
                for pairs in versions
            ),
        )
        for export_df, date in [
            (unedited, dumped_on),
            *((edited, date) for date in edits_published_on),
        ]:
            snapshots.publish_snapshot(
                warehouse, export_df, datetime.date.fromisoformat(date)
            )
    return (
        snapshots.read_all_snapshots(warehouse)
        .groupBy(*exprs("snapshot", "LCITY1 AS region", "is_current"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "min(INTERSECTI) AS first_id",
                "max(INTERSECTI) AS last_id",
            )
        )
    )


def feed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the edited map into the stored export, preserving IDs, and return the changes for the search index.

    If nothing is published yet, the export of the stored cross streets or the unedited map is published first.
    """
    inputs = Inputs(spark, data_dir, output)
    warehouse = Warehouse(spark, output)
    tasks = [boundary_covers, _build_edited_pairs] + (
        [] if EXPORT in warehouse else [named_pairs]
    )
    columns = ["INTERSECTI", "action", *PAIR_KEY, *PLACE_COLUMNS]
    with scratch_scope():
        covers, edited, *unedited = run_concurrently(
            spark, *(partial(task, inputs) for task in tasks)
        )

        def get_or_publish_export() -> DataFrame:
            for pairs in unedited:
                with warehouse.commit(origin=common.origin(inputs)) as initial_txn:
                    store_export(label_points(pairs, covers), initial_txn)
            return _read_export_with_pair_keys(warehouse)

        old, new = run_concurrently(
            spark,
            get_or_publish_export,
            lambda: materialize(to_search_schema(label_points(edited, covers))),
        )
        changes, last_id = export.export_changes(
            old, new, warehouse.notes(EXPORT)["last_number"]
        )
        if changes.isEmpty():
            return changes.select(*columns).limit(0)
        upserts = changes.filter("action != 'delete'")
        with warehouse.commit(last_number=last_id, origin=common.origin(inputs)) as txn:
            txn.replace("export_changes", changes.filter("action != 'adjust'"))
            txn.merge_all(
                changes.select("INTERSECTI"),
                export=upserts.select(*EXPORT_COLUMNS),
                export_sources=upserts.select(warehouse.read(EXPORT_SOURCES).columns),
            )
    return warehouse.read("export_changes").select(*columns)
