"""Helpers for building small test DataFrames."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from junctura.sources.tables import StreetMap
from tests.odd_town import START_TIME, make_arrow_table, node_id, place


def frame(spark, schema, rows):
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array([tuple(row) for row in rows], struct_type)),
        schema,
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def street_map(spark, ways):
    """Build a StreetMap from {way id: ((column, row) grid points, tags)}."""
    nodes = {
        (node_id(*point), 1, 1, START_TIME, place(*point))
        for points, _ in ways.values()
        for point in points
    }
    way_nodes = [
        (way, node_id(*point), i)
        for way, (points, _) in ways.items()
        for i, point in enumerate(points)
    ]
    way_tags = [(way, *tag) for way, (_, tags) in ways.items() for tag in tags.items()]
    return StreetMap(
        table(spark, "nodes", nodes),
        table(spark, "way_nodes", way_nodes),
        table(spark, "way_tags", way_tags),
    )


def ring(*vertices):
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def box(x1, y1, x2, y2):
    return ring((x1, y1), (x2, y1), (x2, y2), (x1, y2))
