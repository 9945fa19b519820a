"""Parquet storage layout for intermediate and output tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from junctura.functions.sql import literal

# Tables of ids, names and coordinates are much smaller with this codec than with Spark's default.
COMPRESSION_CODEC = "zstd"
# Rows per chunk (one _lot value). A task can sort a few times this many wide rows in memory.
ROWS_PER_LOT = 1 << 18
# Allocate several buckets per chunk so that few chunks hash to the same bucket.
_BUCKETS_PER_LOT = 4
# The planner does not treat single-bucket tables as co-partitioned. The maximum is Spark's default limit.
_MIN_BUCKETS, _MAX_BUCKETS = 2, 100_000


def _find_double_columns(data_type: DataType, *path: str) -> Iterator[str]:
    """Yield the Parquet column path of every double in a data type."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _find_double_columns(field.dataType, *path, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _find_double_columns(data_type.elementType, *path, "list", "element")
    elif isinstance(data_type, DoubleType):
        yield ".".join(path)


def _build_writer(df: DataFrame) -> DataFrameWriter:
    # Coordinates repeat only in nearby rows, so the codec compresses them better than dictionary encoding does.
    encoding_options = {
        f"parquet.enable.dictionary#{column}": "false"
        for column in _find_double_columns(df.schema)
    }
    return df.write.options(compression=COMPRESSION_CODEC, **encoding_options)


def write_table(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as Parquet."""
    _build_writer(df).parquet(folder)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table leaves its files in place.
    """
    table_name = f"junctura_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, folder: str, expected_rows: int) -> int:
    """Write a DataFrame bucketed by ``_lot`` without a shuffle, and return the bucket count.

    ``_lot`` identifies a chunk of consecutive rows. ``expected_rows`` may be a rough estimate; it only determines
    the bucket count.
    """
    n_buckets = min(
        _BUCKETS_PER_LOT * expected_rows // ROWS_PER_LOT + _MIN_BUCKETS, _MAX_BUCKETS
    )
    chunked = df.selectExpr(
        "*", f"monotonically_increasing_id() div {ROWS_PER_LOT} AS _lot"
    )
    with _temp_table_name(df.sparkSession) as table_name:
        _build_writer(chunked).bucketBy(n_buckets, "_lot").saveAsTable(
            table_name, format="parquet", path=folder
        )
    return n_buckets


def read_lots(
    spark: SparkSession, folder: str, schema: str, n_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed`` with its ``_lot`` column, exposing the bucketing to the planner."""
    storage_clauses = f"USING parquet CLUSTERED BY (_lot) INTO {n_buckets} BUCKETS LOCATION {literal(folder)}"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}, _lot bigint) {storage_clauses}"
        )
        return spark.table(table_name).withMetadata("_lot", {"n_buckets": n_buckets})


def get_bucket_count(df: DataFrame) -> int | None:
    """Return the bucket count of a DataFrame from ``read_lots``, or None for any other DataFrame."""
    return df.schema["_lot"].metadata.get("n_buckets") if "_lot" in df.columns else None
