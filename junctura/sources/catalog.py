"""Session catalog support for accessing input and output tables by name rather than by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.sources.warehouse import Warehouse

# An input location of the form catalog:<database> refers to a database instead of a folder.
CATALOG_PREFIX = "catalog:"
BUCKET_KEYS = {"nodes": "id", "way_nodes": "way_id", "way_tags": "way_id"}


def quote_qualified_name(name: str) -> str:
    """Quote each part of a dot-separated name as a SQL identifier."""
    return ".".join(_quote_identifier(part) for part in name.split("."))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def create_input_table(
    rows: DataFrame, database: str, name: str, n_buckets: int
) -> None:
    """Create an input table, failing if it exists. Map tables are bucketed by key, with one sorted file per bucket."""
    writer = rows.write
    if bucket_key := BUCKET_KEYS.get(name):
        writer = (
            rows.repartition(n_buckets, bucket_key)
            .write.bucketBy(n_buckets, bucket_key)
            .sortBy(bucket_key)
        )
    writer.saveAsTable(
        quote_qualified_name(f"{database}.{name}"), format="parquet", mode="error"
    )


def is_bucketed(spark: SparkSession, database: str, name: str) -> bool:
    """Return whether a map table is bucketed by its key."""
    columns = spark.catalog.listColumns(quote_qualified_name(f"{database}.{name}"))
    return [column.name for column in columns if column.isBucket] == [BUCKET_KEYS[name]]


def publish_as(
    warehouse: Warehouse, name: str, rows: DataFrame, view: str
) -> DataFrame:
    """Replace a warehouse table, then atomically point a catalog view at the new version.

    The view owns no files, so running queries keep reading their version and dropping the view deletes no data.
    """
    warehouse.replace(name, rows)
    quoted_path = _quote_identifier(warehouse.files.qualified(warehouse.folder(name)))
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} AS SELECT * FROM parquet.{quoted_path}"
    )
    return warehouse.spark.table(quote_qualified_name(view))
