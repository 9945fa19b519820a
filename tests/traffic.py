"""Helpers for measuring shuffle volume when tables are too large to broadcast."""

import pytest
from pyspark.sql import DataFrameWriter

from junctura.sources.tables import StreetMap


def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _find_exchanges(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _find_exchanges(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _find_exchanges(plan.plan())
    children = plan.children()
    return [plan] * (name == "Exchange") + [
        e for i in range(children.size()) for e in _find_exchanges(children.apply(i))
    ]


def measure_shuffle(build_df, unit="Records"):
    """Return the result of `build_df` and its shuffle volume in 'Records' or 'Bytes', including intermediate tables."""
    dfs = []
    original_write = DataFrameWriter.parquet
    total = 0

    def record_and_write(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        dfs.append(build_df())
    for df in dfs:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        total += sum(
            e.metrics().apply(f"shuffle{unit}Written").value()
            for e in _find_exchanges(execution.executedPlan())
        )
    return dfs[-1], total


def make_long_road_map(spark, n_nodes):
    """Build a street map with one long road and a side road connecting its node 5 to the map's last node."""
    geom_expr = "named_struct('x', -122D + id / 1e5, 'y', 45D) AS geom"
    nodes_df = spark.range(n_nodes + 1).selectExpr(
        "id", "1 AS version_no", "1L AS user_id", "now() AS tstamp", geom_expr
    )
    way_nodes_df = spark.range(n_nodes).selectExpr(
        "1L AS way_id", "id AS node_id", "int(id) AS sequence_id"
    )
    tags_sql = "VALUES (1L, 'highway', 'trunk'), (1, 'name', 'Ash'), (2, 'highway', 'service'), (2, 'name', 'Elm')"
    side_road_df = spark.sql(f"VALUES (2, 5, 0), (2, {n_nodes}, 1)")
    return StreetMap(
        nodes_df,
        way_nodes_df.union(side_road_df),
        spark.sql(tags_sql).toDF("way_id", "k", "v"),
    )


def make_rename_edits(spark):
    """Build the edit tables for batch 1, which deletes node 7 of the long road and renames the side road to 'Oak'."""
    version_template = (
        "2 AS version_no, '{}' AS edit_kind, now() AS tstamp, 1 AS batch_no"
    )
    tags_expr = "array(struct('highway' AS k, 'service' AS v), struct('name' AS k, 'Oak' AS v)) AS tags"
    return (
        spark.sql(
            f"SELECT 7L AS node_id, {version_template.format('delete')}, NULL::struct<x: double, y: double> AS geom"
        ),
        spark.sql(
            f"SELECT 2L AS way_id, {version_template.format('modify')}, {tags_expr}"
        ),
        spark.sql("VALUES (2L, 2, 5L, 0)").toDF(
            "way_id", "version_no", "node_id", "sequence_id"
        ),
    )
