"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss and gives the planner accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from junctura.functions.sql import to_ddl, exprs
from junctura.sources.files import HadoopFileSystem, ManagedFolder
from junctura.sources.parquet import read_lots, write_bucketed, write_table

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "intermediate_tables", default=None
)


@cache
def _create_local_temp_folder() -> str:
    """Create a local fallback for the checkpoint folder, deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="junctura-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this package's folder under ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file:{_create_local_temp_folder()}"
    return f"{folder.rstrip('/')}/junctura"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output location, defaulting to a unique path under the checkpoint folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_checkpoint_folder(spark)}/output/{uuid.uuid4().hex}"
    )


@contextmanager
def _scratch_folder(spark: SparkSession) -> Iterator[str]:
    parent = f"{get_checkpoint_folder(spark)}/scratch"
    folder = HadoopFileSystem(spark, parent).new_folder(parent)
    scope_folders = _scope.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    yield folder.path
    if scope_folders is None:
        folder.remove_on_exit()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back. The table lasts until its ``scratch_scope`` or the application ends."""
    with _scratch_folder(rows.sparkSession) as folder:
        write_table(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_bucketed(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Like ``materialize``, but bucket the table with ``write_bucketed``."""
    with _scratch_folder(rows.sparkSession) as folder:
        n_buckets = write_bucketed(rows, folder, expected_rows)
    return read_lots(rows.sparkSession, folder, to_ddl(dict(rows.dtypes)), n_buckets)


def materialize_with_metrics(
    rows: DataFrame, *metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return named aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *exprs(*metrics)))
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, "count(*) AS n")
    return materialized_df, metrics["n"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit. Use for work that writes its result elsewhere."""
    scope_folders: list[ManagedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in sequence, materializing each result and then deleting the earlier intermediate tables."""
    latest_folders: list[ManagedFolder] = []
    for step in steps:
        with scratch_scope():
            scope_folders = _scope.get()
            scope_folders += latest_folders
            rows = materialize(step(rows))
            latest_folders = [scope_folders.pop()]
    for folder in latest_folders:
        if (outer_scope := _scope.get()) is None:
            folder.remove_on_exit()
        else:
            outer_scope.append(folder)
    return rows
