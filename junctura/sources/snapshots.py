"""Monthly export snapshots, which keep the previous export available when a new one is published."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from junctura.functions.sql import to_ddl
from junctura.sources.warehouse import Warehouse

# One table, partitioned by month. Each partition is overwritten independently.
_TABLE = "snapshots"
_PARTITION_PREFIX = f"{_TABLE}/snapshot="


def publish_snapshot(
    warehouse: Warehouse, export_df: DataFrame, date: datetime.date
) -> None:
    """Write an export to its ``YYYY_MM`` partition, atomically overwriting only that month."""
    warehouse.replace(
        f"{_PARTITION_PREFIX}{date:%Y_%m}", export_df, date=date.isoformat()
    )


def list_snapshot_months(warehouse: Warehouse) -> list[str]:
    """Return the months that have a snapshot, oldest first."""
    return [
        name.removeprefix(_PARTITION_PREFIX)
        for name in warehouse.names()
        if name.startswith(_PARTITION_PREFIX)
    ]


def read_snapshot(warehouse: Warehouse, month: str | None = None) -> DataFrame:
    """Read the snapshot for a month, defaulting to the latest."""
    return warehouse.read(
        f"{_PARTITION_PREFIX}{month or max(list_snapshot_months(warehouse), default='YYYY_MM')}"
    )


def read_all_snapshots(warehouse: Warehouse) -> DataFrame:
    """Read all snapshots, adding the ``snapshot`` and ``is_current`` columns.

    This is a single scan, and filtering on either column enables partition pruning.
    """
    months = list_snapshot_months(warehouse)
    schema = to_ddl({**dict(read_snapshot(warehouse).dtypes), "snapshot": "string"})
    reader = warehouse.spark.read.schema(schema).option(
        "basePath", f"{warehouse.location}/{_TABLE}"
    )
    snapshots_df = reader.parquet(
        *(warehouse.folder(f"{_PARTITION_PREFIX}{month}") for month in months)
    )
    return snapshots_df.selectExpr("*", f"snapshot = '{months[-1]}' AS is_current")
