"""Jobs that build intersection search datasets or process a search log in batch.

``stored`` is the output location of a previous run. When set, jobs read its cross streets instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.config import REGIONS
from junctura.operators import pair_reports, search
from junctura.operators.lines import project_segments, way_segments
from junctura.operators.ways import filter_members_by_ways, named_highways
from junctura.plans.common import (
    get_labelled_pairs,
    named_pairs,
    plain_pairs,
    load_rule_book,
)
from junctura.session import run_concurrently
from junctura.sources.fixed_folder import FixedFolder
from junctura.sources.scratch import materialize, resolve_output_folder, scratch_scope
from junctura.sources.tables import Inputs, StreetMap


def street_gazetteer(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """List the streets in each region with their junction count, cross-street count and primary ZIP code."""
    return pair_reports.build_gazetteer(
        get_labelled_pairs(Inputs(spark, data_dir, stored))
    )


def junction_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``junction_documents`` as JSON Lines, with one search document per junction listing its streets."""
    export_folder = FixedFolder(
        spark,
        resolve_output_folder(spark, output),
        "junction_documents",
        "junctions",
        date_file="_date",
    )
    with scratch_scope(), export_folder.replace() as folder:
        documents = pair_reports.build_search_documents(
            get_labelled_pairs(Inputs(spark, data_dir, output))
        )
        documents.write.json(folder)
    return spark.read.schema(documents.schema).json(export_folder.path)


def autocomplete_prefixes(
    spark: SparkSession,
    data_dir: str,
    max_prefix: int = 6,
    top: int = 5,
    stored: str | None = None,
) -> DataFrame:
    """Return the top street suggestions for each prefix of up to ``max_prefix`` characters."""
    return search.build_prefix_suggestions(
        named_pairs(Inputs(spark, data_dir, stored)), max_prefix, top
    )


def _load_parsed_requests(inputs: Inputs) -> DataFrame:
    requests = search.deduplicate_requests(
        inputs["search_requests"], "query_text", "city_hint"
    )
    return materialize(search.parse_searches(requests, load_rule_book(inputs)))


def geocode_requests(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Geocode free-text intersection searches against the cross streets."""
    inputs = Inputs(spark, data_dir, stored)
    requests, pairs = run_concurrently(
        spark,
        lambda: _load_parsed_requests(inputs),
        lambda: get_labelled_pairs(inputs, [REGIONS]),
    )
    return search.geocode(requests, search.build_search_index(pairs))


def geocode_fuzzy(
    spark: SparkSession, data_dir: str, max_distance: int = 2, stored: str | None = None
) -> DataFrame:
    """Suggest the closest known street pair for searches that are unmatched because one name is misspelt."""
    inputs = Inputs(spark, data_dir, stored)
    requests, pairs = run_concurrently(
        spark, lambda: _load_parsed_requests(inputs), lambda: named_pairs(inputs)
    )
    return search.suggest_pairs(requests, pairs, max_distance)


def reverse_geocode(
    spark: SparkSession,
    data_dir: str,
    radius_ft: float = 500.0,
    stored: str | None = None,
) -> DataFrame:
    """Find the nearest intersection to the location of each search request."""
    inputs = Inputs(spark, data_dir, stored)
    points = search.request_positions(inputs["search_requests"])
    return search.find_nearest_intersections(
        points, plain_pairs(inputs), radius_ft
    ).drop("x", "y")


def snap_to_street(
    spark: SparkSession, data_dir: str, radius_ft: float = 200.0
) -> DataFrame:
    """Snap the location of each search request to the nearest point on a named street."""
    nodes, way_nodes, way_tags, requests = Inputs(spark, data_dir).several(
        *StreetMap._fields, "search_requests"
    )
    streets = materialize(named_highways(way_tags).select("way_id", "name"))
    segments = project_segments(
        way_segments(filter_members_by_ways(way_nodes, streets), nodes)
    )
    return (
        search.snap_points(search.request_positions(requests), segments, radius_ft)
        .join(streets, "way_id", "left")
        .select("request_id", "way_id", "name", "distance_ft", "snap_x", "snap_y")
    )


def approx_top_searches(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the most frequent search queries, as candidates for caching."""
    return search.find_frequent_searches(
        Inputs(spark, data_dir)["search_requests"], min_share
    )
