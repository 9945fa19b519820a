"""Backfill a stream from an archive table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from junctura.functions.sql import to_ddl
from junctura.sources.files import HadoopFileSystem
from junctura.sources.tables import ROW_KEYS, SCHEMAS, Inputs

# Integer SQL expression that orders each archive table's rows by arrival.
ARRIVAL_ORDER_EXPRS = {
    "node_edits": "batch_no",
    "way_edits": "batch_no",
    "search_requests": "unix_micros(received_at)",
}
DEFAULT_NUM_BATCHES = 3


def read_input_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    HadoopFileSystem(spark, folder).make_folder(folder)
    # By default, Spark ignores files last modified more than a week before the newest one.
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[table]))
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def backfill(
    inputs: Inputs,
    table: str,
    landing_folder: str,
    job: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay an archive table into a job's landing folder in arrival order, in batches covering equal intervals.

    The job runs after each batch and stops once it has caught up, so each run resumes from the previous run's
    checkpoint. A live job reading the same folder continues from there. The landing folder also tracks what has been
    replayed: a second call appends only the rows added to the archive since, regardless of their age.
    """
    spark = inputs.spark
    arrival_expr = ARRIVAL_ORDER_EXPRS[table]
    writer = job(read_input_stream(spark, landing_folder, table)).trigger(
        availableNow=True
    )
    pending_df = inputs[table]
    replayed_df = spark.read.schema(to_ddl(SCHEMAS[table])).parquet(landing_folder)
    if replayed_df.inputFiles():
        writer.start().awaitTermination()
        pending_df = pending_df.join(replayed_df, ROW_KEYS[table], "left_anti")
    min_arrival, max_arrival = pending_df.selectExpr(
        f"min({arrival_expr})", f"max({arrival_expr})"
    ).first()
    if min_arrival is None:
        return
    batch_bounds = sorted(
        {
            min_arrival + (max_arrival + 1 - min_arrival) * i // n_batches
            for i in range(n_batches + 1)
        }
    )
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        pending_df.filter(
            f"{arrival_expr} >= {start} AND {arrival_expr} < {stop}"
        ).write.mode("append").parquet(landing_folder)
        writer.start().awaitTermination()
