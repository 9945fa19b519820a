"""Schemas and readers for the input tables, and access to stored result tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.functions.geometry import POINT_TYPE, POLYGON_TYPE
from junctura.functions.sql import to_ddl, exprs
from junctura.session import run_concurrently
from junctura.sources.catalog import CATALOG_PREFIX, is_bucketed, quote_qualified_name
from junctura.sources.warehouse import Warehouse

_EDIT_COLUMNS = {
    "version_no": "int",
    "edit_kind": "string",
    "tstamp": "timestamp",
    "batch_no": "int",
}
_FEATURE_COLUMNS = {"feature_id": "bigint", "layer": "string"}
_GEOMETRY_COLUMNS = {"srid": "int", "geom": POLYGON_TYPE}

SCHEMAS: dict[str, dict[str, str]] = {
    "nodes": {
        "id": "bigint",
        "version_no": "int",
        "user_id": "bigint",
        "tstamp": "timestamp",
        "geom": POINT_TYPE,
    },
    "way_nodes": {"way_id": "bigint", "node_id": "bigint", "sequence_id": "int"},
    "way_tags": {"way_id": "bigint", "k": "string", "v": "string"},
    "name_rules": {
        "rule_no": "bigint",
        "rule_set": "string",
        "str": "string",
        "replacement": "string",
        "street_type": "string",
        "prefix": "string",
        "suffix": "string",
    },
    "city_limits": {**_FEATURE_COLUMNS, "city_name": "string", **_GEOMETRY_COLUMNS},
    "county_lines": {**_FEATURE_COLUMNS, "county": "string", **_GEOMETRY_COLUMNS},
    "zip_areas": {
        **_FEATURE_COLUMNS,
        "zipcode": "int",
        "zip": "string",
        **_GEOMETRY_COLUMNS,
    },
    "zip_surveys": {
        **_FEATURE_COLUMNS,
        "zipcode": "int",
        "zip": "string",
        **_GEOMETRY_COLUMNS,
    },
    "name_variants": {
        "variant_id": "bigint",
        "way_id": "bigint",
        "source": "string",
        "variant": "string",
    },
    "boundary_files": {
        "file_id": "bigint",
        "layer": "string",
        "delivered_at": "timestamp",
        "srid": "int",
        "shp": "binary",
        "shx": "binary",
        "dbf": "binary",
    },
    "node_edits": {"node_id": "bigint", **_EDIT_COLUMNS, "geom": POINT_TYPE},
    "way_edits": {
        "way_id": "bigint",
        **_EDIT_COLUMNS,
        "tags": "array<struct<k:string,v:string>>",
    },
    "way_edit_nodes": {
        "way_id": "bigint",
        "version_no": "int",
        "node_id": "bigint",
        "sequence_id": "int",
    },
    "search_requests": {
        "request_id": "bigint",
        "device_id": "bigint",
        "requested_at": "timestamp",
        "received_at": "timestamp",
        "query_text": "string",
        "city_hint": "string",
        "geom": POINT_TYPE,
        "picked_node_id": "bigint",
    },
}

# Deduplication keys for each log table.
ROW_KEYS = {
    "node_edits": ["node_id", "version_no"],
    "way_edits": ["way_id", "version_no"],
    "search_requests": ["request_id"],
}

# (stored, declared) type pairs that the Parquet reader converts losslessly.
_COMPATIBLE_TYPES = {("int", "bigint"), ("timestamp_ntz", "timestamp")}


class SchemaError(ValueError):
    """A required column of a table or file is missing or has the wrong type."""


class StreetMap(NamedTuple):
    """The three tables of a map. They may come from any source: files, a catalog or JDBC."""

    nodes: DataFrame
    way_nodes: DataFrame
    way_tags: DataFrame


class BucketedMap(StreetMap):
    """A map whose ``way_nodes`` and ``way_tags`` are bucketed by ``way_id``, so they can be joined without a shuffle."""


def get_input_table_name(table: str) -> str:
    """Return the name under which an ingestion job stores a table for downstream jobs."""
    return f"inputs/{table}"


def require_columns(df: DataFrame, columns: dict[str, str], table: str) -> DataFrame:
    """Return the DataFrame if it has the required columns and types, otherwise raise ``SchemaError``."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in columns.items()
        if actual_types.get(name) != expected_type
        and (actual_types.get(name), expected_type) not in _COMPATIBLE_TYPES
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df


class _FolderSource:
    """Reads each table from ``<folder>/<name>.parquet``, unless an ingestion job has stored one of that name there."""

    map_type = StreetMap

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._loaded = Warehouse(spark, folder)

    def paths(self, name: str) -> list[str]:
        is_loaded = get_input_table_name(name) in self._loaded
        return [
            (
                self._loaded.folder(get_input_table_name(name))
                if is_loaded
                else f"{self._loaded.location}/{name}.parquet"
            )
        ]

    def __contains__(self, name: str) -> bool:
        return self._loaded.files.exists(*self.paths(name))

    def read(self, name: str) -> DataFrame:
        # An explicit schema would silently read a missing column as NULL, so validate the file schema first.
        require_columns(
            self._spark.read.parquet(*self.paths(name)), SCHEMAS[name], name
        )
        return self._spark.read.schema(to_ddl(SCHEMAS[name])).parquet(*self.paths(name))


class _CatalogSource:
    def __init__(self, spark: SparkSession, database: str) -> None:
        self._spark, self._database = spark, database

    @cached_property
    def map_type(self) -> type[StreetMap]:
        are_bucketed = all(
            is_bucketed(self._spark, self._database, name)
            for name in ("way_nodes", "way_tags")
        )
        return BucketedMap if are_bucketed else StreetMap

    def paths(self, name: str) -> list[str]:
        return [unquote(uri) for uri in self.read(name).inputFiles()]

    def __contains__(self, name: str) -> bool:
        return self._spark.catalog.tableExists(
            quote_qualified_name(f"{self._database}.{name}")
        )

    def read(self, name: str) -> DataFrame:
        df = require_columns(
            self._spark.table(quote_qualified_name(f"{self._database}.{name}")),
            SCHEMAS[name],
            name,
        )
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in SCHEMAS[name].items()
            )
        )


class Inputs:
    """Input tables from a folder or ``catalog:<database>``, validated on first use and read with their declared types.

    ``results_location`` is the output location of earlier jobs, whose results are reused instead of recomputed. A
    result's ``origin`` metadata holds the fingerprints of its source tables, and the result is stale if the files of
    any of them have changed. Tables that are absent from this source do not invalidate it.
    """

    def __init__(
        self, spark: SparkSession, location: str, results_location: str | None = None
    ) -> None:
        self.spark, location = spark, str(location)
        self._results = Warehouse(spark, results_location) if results_location else None
        in_catalog = location.startswith(CATALOG_PREFIX)
        self._source = (_CatalogSource if in_catalog else _FolderSource)(
            spark, location.removeprefix(CATALOG_PREFIX)
        )
        self._tables: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, int] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._source

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._source.read(name)
        return self._tables[name]

    def several(self, *names: str) -> list[DataFrame]:
        """Load several tables, listing their files concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def street_map(self) -> StreetMap:
        return self._source.map_type(*self.several(*StreetMap._fields))

    def fingerprints(self, names: Iterable[str]) -> dict[str, int]:
        """Return a hash of each existing table's file metadata for change detection. File contents are not read."""
        existing_names = [name for name in names if name in self]
        uncached_paths = {
            name: self._source.paths(name)
            for name in existing_names
            if name not in self._fingerprints
        }
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listings = [
            reader.load(paths).withColumn("name", F.lit(name))
            for name, paths in uncached_paths.items()
            if paths
        ]
        # Hash relative paths so that moving an otherwise unchanged table preserves its fingerprint.
        hash_exprs = exprs(
            "bit_xor(xxhash64(substring_index(path, '/' || name, -1), length, modificationTime))"
        )
        hash_rows = (
            reduce(DataFrame.union, listings).groupBy("name").agg(*hash_exprs).collect()
            if listings
            else []
        )
        self._fingerprints.update(dict.fromkeys(uncached_paths, 0) | dict(hash_rows))
        return {name: self._fingerprints[name] for name in existing_names}

    def origin_of(self, result_name: str) -> dict[str, int]:
        return (
            self._results.notes(result_name).get("origin", {}) if self._results else {}
        )

    def changed_since(self, result_name: str) -> set[str]:
        """Return the names of the input tables that have changed since a stored result was computed."""
        stored_fingerprints = self.origin_of(result_name)
        return {
            name
            for name, fingerprint in self.fingerprints(stored_fingerprints).items()
            if fingerprint != stored_fingerprints[name]
        }

    def result(self, name: str, despite: Iterable[str] = ()) -> DataFrame | None:
        """Return a stored result, or None if it is missing or stale. Changes to the inputs in ``despite`` are ignored."""
        is_usable = (
            self._results
            and name in self._results
            and self.changed_since(name) <= set(despite)
        )
        return self._results.read(name) if is_usable else None
