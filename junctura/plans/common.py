"""Loading and storage steps shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from junctura.config import LAYER_GROUPS, LayerGroup
from junctura.functions.geometry import POLYGON_TYPE
from junctura.operators import junctions
from junctura.operators.boundaries import (
    CompiledBoundaryLayer,
    harmonize_features,
    index_features,
    union_source_layers,
)
from junctura.operators.cover import CellCover, build_cover
from junctura.operators.edits import edited_map
from junctura.operators.locate import FaceIndex, build_label_lookup, label_points
from junctura.operators.names import (
    SIDE_COLUMNS,
    attach_parts,
    name_dictionary,
    distinct_pair_names,
    distinct_raw_names,
)
from junctura.rules import RuleBook
from junctura.session import run_concurrently
from junctura.sources.fixed_folder import FixedFolder
from junctura.sources.scratch import materialize, materialize_bucketed, scratch_scope
from junctura.sources.shapefiles import DecodedBoundaryFiles, read_shapefiles
from junctura.sources.tables import Inputs, StreetMap
from junctura.sources.warehouse import Transaction, Warehouse

# The pair table shared by the full pipeline and the individual steps. Its columns depend on which steps have run.
CROSS_STREETS = "cross_streets"
# Nodes affected by merged edits, where the stored pairs may differ from those of the map dump.
TOUCHED_NODES = "touched_nodes"
_PAIR_COLUMNS = [*junctions.PAIR_KEY, "x", "y"]


def load_rule_book(inputs: Inputs) -> RuleBook:
    return RuleBook.from_table(inputs["name_rules"])


def layer_table_names(families: Sequence[LayerGroup]) -> list[str]:
    """Return the distinct input table names for the given layer groups."""
    return list(
        dict.fromkeys(layer.table for family in families for layer in family.layers)
    )


def origin(inputs: Inputs) -> dict[str, int]:
    """Return the input fingerprints to record as lineage for the cross streets or an export.

    Unavailable inputs keep their previously recorded fingerprints.
    """
    result_tables = [CROSS_STREETS, *map(faces_table, LAYER_GROUPS)]
    recorded = {
        table: fingerprint
        for name in result_tables
        for table, fingerprint in inputs.origin_of(name).items()
    }
    return recorded | inputs.fingerprints(
        [*StreetMap._fields, "name_rules", *layer_table_names(LAYER_GROUPS)]
    )


def compiled_table_name(family: LayerGroup) -> str:
    """Return the table name for a layer group's compiled layer."""
    return f"{family.name}_layer"


def faces_table(family: LayerGroup) -> str:
    """Return the table name for a layer group's faces."""
    return f"{family.name}_faces"


def cover_table_name(family: LayerGroup) -> str:
    """Return the table name for a layer group's cell cover, which is used to label points."""
    return f"{family.name}_cover"


def store_faces(
    faces: DataFrame,
    family: LayerGroup,
    txn: Transaction,
    cover: CellCover | None = None,
) -> None:
    """Overwrite a layer group's faces and cell cover, building the cover if none is provided."""
    run_concurrently(
        faces.sparkSession,
        lambda: txn.replace(faces_table(family), faces),
        lambda: txn.replace(
            cover_table_name(family),
            (cover or build_cover(faces, [family.point_column])).pages,
        ),
    )


def store_layer(
    layer: CompiledBoundaryLayer, txn: Transaction, cover: CellCover | None = None
) -> None:
    run_concurrently(
        layer.settled.sparkSession,
        lambda: txn.replace(compiled_table_name(layer.family), layer.polygons()),
        lambda: store_faces(layer.faces(), layer.family, txn, cover),
    )


def load_boundary_sources(
    inputs: Inputs, families: Sequence[LayerGroup] = LAYER_GROUPS
) -> DataFrame:
    """Load the features of the given layer groups in their source coordinates."""
    table_names = layer_table_names(families)
    return union_source_layers(
        dict(zip(table_names, inputs.several(*table_names))), families
    )


def load_boundary_features(
    inputs: Inputs, families: Sequence[LayerGroup] = LAYER_GROUPS
) -> DataFrame:
    """Load and harmonize the features of the given layer groups."""
    return harmonize_features(load_boundary_sources(inputs, families), families)


def load_boundary_indexes(
    inputs: Inputs, families: Sequence[LayerGroup] = LAYER_GROUPS
) -> list[FaceIndex]:
    """Return, in order, one index per stored layer and one shared index built from source for the remaining layers."""
    stored = {
        family: faces
        for family in families
        if (faces := inputs.result(faces_table(family))) is not None
    }
    indexes = {
        f: FaceIndex.of(faces, [f.point_column], inputs.result(cover_table_name(f)))
        for f, faces in stored.items()
    }
    if missing := [family for family in families if family not in stored]:
        indexes[missing[0]] = index_features(
            load_boundary_features(inputs, missing), missing
        )
    return [indexes[family] for family in families if family in indexes]


def boundary_covers(
    inputs: Inputs, families: Sequence[LayerGroup] = LAYER_GROUPS
) -> list[CellCover]:
    """Return the layer groups' cell covers for labelling points, building only those not already stored."""
    return run_concurrently(
        inputs.spark,
        *(index.cover for index in load_boundary_indexes(inputs, families)),
    )


def store_deliveries(
    deliveries: DecodedBoundaryFiles, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the tables of delivered features, quarantined files and unlabelled files, and return the features."""
    with warehouse.commit() as txn:
        txn.replace_all(
            delivered_boundaries=deliveries.records,
            quarantined_deliveries=deliveries.broken,
            unlabelled_deliveries=deliveries.unlabelled,
        )
    return warehouse.read("delivered_boundaries")


def layer_folder(warehouse: Warehouse, family: LayerGroup) -> FixedFolder:
    """Return the folder for a layer group's exported shapefiles."""
    return FixedFolder(
        warehouse.spark, warehouse.location, f"{family.name}_shapefiles", family.name
    )


def load_finished_layer(
    warehouse: Warehouse, location: str, family: LayerGroup
) -> DataFrame:
    """Overwrite ``<family>_shapes`` with the exported shapefiles at ``location``. A corrupt file fails the job."""
    folder = layer_folder(Warehouse(warehouse.spark, location), family).path
    label_column = family.area_column
    records = read_shapefiles(
        warehouse.spark, folder, {label_column: "string", "geom": POLYGON_TYPE}
    )
    return warehouse.replace(f"{family.name}_shapes", records.fillna("", label_column))


def load_edited_map(inputs: Inputs) -> tuple[StreetMap, DataFrame]:
    """Return the map with all edits applied, and the affected nodes."""
    return edited_map(
        inputs.street_map(),
        *inputs.several("node_edits", "way_edits", "way_edit_nodes"),
    )


def settled(street_map: StreetMap) -> StreetMap:
    """Materialize an edited map for a full run, which reads each table several times."""
    nodes, way_nodes, way_tags = street_map
    write_tasks = [
        partial(materialize, df)
        for df in (nodes.select("id", "geom"), way_nodes, way_tags)
    ]
    return StreetMap(*run_concurrently(nodes.sparkSession, *write_tasks))


def current_pairs(inputs: Inputs) -> DataFrame | None:
    """Return this map's stored cross streets, if any, dropping columns made stale by rule or boundary changes."""
    derived_columns = {
        table: [family.point_column]
        for family in LAYER_GROUPS
        for table in layer_table_names([family])
    }
    derived_columns["name_rules"] = list(SIDE_COLUMNS)
    if (stored := inputs.result(CROSS_STREETS, despite=derived_columns)) is None:
        return None
    return stored.drop(
        *(
            column
            for table in inputs.changed_since(CROSS_STREETS)
            for column in derived_columns[table]
        )
    )


def _read_stored_pairs(inputs: Inputs, *columns: str) -> DataFrame | None:
    stored = current_pairs(inputs)
    return (
        stored.select(*_PAIR_COLUMNS, *columns)
        if stored is not None and {*columns} <= {*stored.columns}
        else None
    )


def get_or_compute_pairs(inputs: Inputs) -> DataFrame:
    """Return the cross streets stored for these inputs with any added columns, or compute and materialize them."""
    stored = current_pairs(inputs)
    return (
        materialize(junctions.cross_streets(inputs.street_map()))
        if stored is None
        else stored
    )


def plain_pairs(inputs: Inputs) -> DataFrame:
    """Return the cross streets without name parts or labels."""
    return get_or_compute_pairs(inputs).select(*_PAIR_COLUMNS)


def with_name_parts(pairs: DataFrame, inputs: Inputs) -> DataFrame:
    return attach_parts(
        pairs,
        materialize(
            name_dictionary(distinct_pair_names(pairs), load_rule_book(inputs))
        ),
    )


def _build_pairs_and_dictionary(
    street_map: StreetMap, inputs: Inputs
) -> list[DataFrame]:
    return run_concurrently(
        inputs.spark,
        lambda: materialize_bucketed(
            junctions.cross_streets(street_map), street_map.way_nodes.count()
        ),
        lambda: materialize(
            name_dictionary(
                distinct_raw_names(street_map.way_tags), load_rule_book(inputs)
            )
        ),
    )


def build_named_pairs(street_map: StreetMap, inputs: Inputs) -> DataFrame:
    """Build a map's cross streets with the parsed parts of both names."""
    return attach_parts(*_build_pairs_and_dictionary(street_map, inputs))


def named_pairs(inputs: Inputs) -> DataFrame:
    """Return the cross streets with the parsed parts of both names, reusing stored results where available."""
    if (named := _read_stored_pairs(inputs, *SIDE_COLUMNS)) is not None:
        return named
    pairs = _read_stored_pairs(inputs)
    return (
        build_named_pairs(inputs.street_map(), inputs)
        if pairs is None
        else with_name_parts(pairs, inputs)
    )


def get_labelled_pairs(
    inputs: Inputs,
    families: Sequence[LayerGroup] = LAYER_GROUPS,
    with_names: bool = True,
) -> DataFrame:
    """Return the cross streets with the layer groups' labels and, if ``with_names`` is set, the parts of both names."""
    stored = _read_stored_pairs(
        inputs,
        *(SIDE_COLUMNS if with_names else []),
        *(f.point_column for f in families),
    )
    if stored is not None:
        return stored
    get_covers = partial(boundary_covers, inputs, families)
    if with_names and families and current_pairs(inputs) is None:
        pairs_and_dictionary, covers = run_concurrently(
            inputs.spark,
            lambda: _build_pairs_and_dictionary(inputs.street_map(), inputs),
            get_covers,
        )
        return attach_parts(*pairs_and_dictionary, build_label_lookup(covers))
    get_pairs = partial(named_pairs if with_names else plain_pairs, inputs)
    return label_points(*run_concurrently(inputs.spark, get_pairs, get_covers))


def store_pairs(
    inputs: Inputs, warehouse: Warehouse, make_pairs: Callable[[], DataFrame]
) -> DataFrame:
    """Overwrite the stored cross streets, record their lineage and clean up intermediate tables."""
    with scratch_scope():
        pairs, fingerprints = run_concurrently(
            inputs.spark, make_pairs, lambda: origin(inputs)
        )
        return warehouse.replace(CROSS_STREETS, pairs, origin=fingerprints)
