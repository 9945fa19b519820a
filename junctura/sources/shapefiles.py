"""Read and write shapefiles through the ``shapefile`` data source.

Tasks open the files with PyArrow. Session settings ``spark.junctura.storage.<name>`` are passed to its file system
as options, such as ``region`` or ``endpoint_override`` for S3. A ``viewfs://`` path is first resolved against the
session's mount table, so tasks access the underlying storage directly.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from junctura.config import LAYER_GROUPS, LayerGroup
from junctura.functions.geometry import POINT_TYPE, POLYGON_TYPE
from junctura.functions.sql import to_ddl, exprs, map_lookup
from junctura.kernels.shapefile import read_held_files
from junctura.kernels.shapefile_source import ShapefileSource, unfit_columns
from junctura.kernels.storage import OPTION_PREFIX, Location, report_fault
from junctura.session import run_concurrently
from junctura.sources.files import HadoopFileSystem
from junctura.sources.scratch import materialize
from junctura.sources.tables import SchemaError

_CONF_PREFIX = "spark.junctura."
_DECODED_SCHEMA = {
    "_record_no": "int",
    "_label": "string",
    "geom": POLYGON_TYPE,
    "_problem": "string",
    "_is_broken": "boolean",
}
_UNDECLARED_LAYER_REASON_SQL = (
    "IF(srid IS NULL, 'layer is not declared', reason) AS reason"
)

_registered_sessions: WeakSet[SparkSession] = WeakSet()


class DecodedBoundaryFiles(NamedTuple):
    """Records from valid boundary files, plus the invalid files and those missing their label field."""

    records: DataFrame
    broken: DataFrame
    unlabelled: DataFrame


def register(spark: SparkSession) -> None:
    """Register ``ShapefileSource`` so that the current thread can use ``format("shapefile")``."""
    if spark not in _registered_sessions:
        spark.dataSource.register(ShapefileSource)
        _registered_sessions.add(spark)
    # Spark resolves Python data sources through the thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def _get_storage_options(spark: SparkSession, path: str) -> dict[str, str]:
    storage_conf = {
        k: v
        for k, v in spark.conf.getAll.items()
        if k.startswith(_CONF_PREFIX + OPTION_PREFIX)
    }
    return {"path": HadoopFileSystem(spark, path).uri(path)} | {
        k.removeprefix(_CONF_PREFIX): v for k, v in storage_conf.items()
    }


def _write_shapefile(df: DataFrame, folder: str, **options: str | int) -> None:
    register(df.sparkSession)
    df.write.save(
        format="shapefile",
        mode="append",
        **_get_storage_options(df.sparkSession, folder),
        **options,
    )


class ShapefileSink:
    """An empty output folder, verified to be writable by tasks. Create it before computing the result to fail fast.

    Use ``FixedFolder`` to overwrite an earlier export.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        if self._files.names(folder):
            raise FileExistsError(folder)
        with self._trial_folder() as temp_folder:
            check_write_access = partial(
                report_fault, Location.of(_get_storage_options(spark, temp_folder))
            )
            errors = (
                spark.range(2, numPartitions=2)
                .mapInArrow(check_write_access, "fault string")
                .dropna()
                .collect()
            )
        if errors:
            raise OSError(
                f"tasks cannot write shapefiles to {folder}: {errors[0]['fault']}"
            )

    @contextmanager
    def _trial_folder(self) -> Iterator[str]:
        temp_folder = self._files.new_folder(self._folder)
        self._files.make_folder(temp_folder.path)
        try:
            yield temp_folder.path
        finally:
            temp_folder.remove()

    def _rehearse(self) -> None:
        with self._trial_folder() as temp_folder:
            _write_shapefile(
                self._spark.sql("SELECT struct(0D AS x, 0D AS y) AS geom"), temp_folder
            )
            read_points(self._spark, temp_folder, {}).collect()

    def write_result(
        self, build_df: Callable[[], DataFrame], stem: str = "part"
    ) -> None:
        """Build and write a DataFrame. A concurrent dummy write warms up the data source's slow-starting Python workers."""
        self.write(run_concurrently(self._spark, build_df, self._rehearse)[0], stem)

    def write(self, df: DataFrame, stem: str = "part", **options: str | int) -> None:
        """Write the points or dissolved polygons in ``geom`` with their string and integer columns, all or nothing."""
        if unsupported_columns := unfit_columns(df.schema):
            raise SchemaError(
                f"a shapefile cannot hold the columns {unsupported_columns}"
            )
        if dict(df.dtypes)["geom"] == POLYGON_TYPE:
            df = df.selectExpr(
                "* EXCEPT (geom)", "transform(geom, ring -> reverse(ring)) AS geom"
            )
        _write_shapefile(df, self._folder, stem=stem, **options)


def read_shapefiles(
    spark: SparkSession, path: str, columns: Mapping[str, str], **options: str | int
) -> DataFrame:
    """Read the given columns from one shapefile, or recursively from all shapefiles in a folder."""
    register(spark)
    options = {
        "min_tasks": spark.sparkContext.defaultParallelism,
        **_get_storage_options(spark, path),
        **options,
    }
    return spark.read.load(format="shapefile", schema=to_ddl(dict(columns)), **options)


def read_points(
    spark: SparkSession, path: str, fields: Mapping[str, str], **options: str | int
) -> DataFrame:
    """Read ``geom`` and the given fields from point shapefiles. Blanks become NULL; a corrupt file fails the job."""
    return read_shapefiles(spark, path, {"geom": POINT_TYPE, **fields}, **options)


def _get_label_fields(layer_groups: Sequence[LayerGroup]) -> dict[str, str]:
    return {
        layer.name: layer.shapefile_field
        for group in layer_groups
        for layer in group.layers
    }


def _split_by_validity(decoded_df: DataFrame) -> DecodedBoundaryFiles:
    """Separate valid records from invalid files. An error in any split rejects the whole file; shp errors take priority."""
    decoded_df, file_columns = materialize(decoded_df), [
        column for column in decoded_df.columns if column not in _DECODED_SCHEMA
    ]
    errors_df = (
        decoded_df.where("_is_broken OR srid IS NULL")
        .groupBy(*file_columns)
        .agg(*exprs("max(_problem) AS reason"))
    )
    invalid_df = materialize(
        errors_df.selectExpr(*file_columns, _UNDECLARED_LAYER_REASON_SQL)
    )
    valid_df = decoded_df.join(invalid_df, "file_id", "left_anti")
    record_columns = (
        "file_id",
        "_record_no AS record_no",
        "layer",
        "_label AS label",
        "srid",
        "geom",
    )
    unlabelled_df = valid_df.where("_problem IS NOT NULL").selectExpr(
        "file_id", "layer", "_problem AS reason"
    )
    return DecodedBoundaryFiles(
        valid_df.where("_problem IS NULL").selectExpr(*record_columns),
        invalid_df,
        unlabelled_df,
    )


def decode_boundary_folder(
    spark: SparkSession,
    folder: str,
    srids: Mapping[str, int],
    layer_groups: Sequence[LayerGroup] = LAYER_GROUPS,
    **options: int,
) -> DecodedBoundaryFiles:
    """Decode the polygon files ``<folder>/<layer>/*.shp``. Invalid files are left in place and reported by ``stem``.

    A file whose layer has no SRID cannot be georeferenced and is treated as invalid.
    """
    columns = {"_stem": "string", **_DECODED_SCHEMA}
    return _split_by_validity(
        read_shapefiles(
            spark,
            folder,
            columns,
            label_fields=json.dumps(_get_label_fields(layer_groups)),
            **options,
        )
        .selectExpr("*", "substring_index(_stem, '/', -2) AS name")
        .selectExpr(
            "xxhash64(name) AS file_id",
            "substring_index(name, '/', 1) AS layer",
            "_stem AS stem",
            *_DECODED_SCHEMA,
        )
        .selectExpr("*", f"{map_lookup(dict(srids), 'int', 'layer')} AS srid")
    )


def decode_boundary_table(
    boundary_files: DataFrame, layer_groups: Sequence[LayerGroup] = LAYER_GROUPS
) -> DecodedBoundaryFiles:
    """Decode polygon files stored in a table. Corrupt files and those with no SRID are returned with their content."""
    file_columns = {"file_id": "bigint", "layer": "string", "srid": "int"}
    label_field = f"{map_lookup(_get_label_fields(layer_groups), 'string', 'layer')} AS label_field"
    files_df = boundary_files.where("srid IS NOT NULL").selectExpr(
        *file_columns, "shp", "dbf", label_field
    )
    schema = StructType.fromDDL(to_ddl(file_columns | _DECODED_SCHEMA))
    decoded = _split_by_validity(
        files_df.mapInArrow(partial(read_held_files, to_arrow_schema(schema)), schema)
    )
    with_reason_df = boundary_files.join(
        decoded.broken.select("file_id", "reason"), "file_id", "left"
    )
    return decoded._replace(
        broken=with_reason_df.selectExpr(
            "* EXCEPT (reason)", _UNDECLARED_LAYER_REASON_SQL
        ).where("reason IS NOT NULL")
    )
