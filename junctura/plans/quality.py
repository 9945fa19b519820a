"""Data quality jobs that check the map and a run's output before it is published.

``stored`` is the output location of a previous run. When set, jobs check its cross streets instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.config import REGIONS
from junctura.operators import map_checks, pair_reports
from junctura.plans.common import get_labelled_pairs, named_pairs, plain_pairs
from junctura.sources.scratch import materialize
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import publish_table


def osm_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the three map tables with their schemas and report every incomplete or inconsistent node and way."""
    return publish_table(
        map_checks.element_faults(Inputs(spark, data_dir).street_map()),
        output,
        "map_faults",
    )


def duplicate_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with the same coordinates, which leave streets disconnected, and identify the node to keep."""
    return map_checks.coincident_nodes(
        *Inputs(spark, data_dir).several("nodes", "way_nodes")
    )


def unnoded_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highways that cross without a shared node: overpasses, or mapping errors that hide an intersection."""
    return map_checks.crossings_without_node(Inputs(spark, data_dir).street_map())


def near_miss_ends(
    spark: SparkSession, data_dir: str, gap_ft: float = 10.0
) -> DataFrame:
    """Find dead ends within ``gap_ft`` of another road, where an intersection is probably missing."""
    return map_checks.near_misses(Inputs(spark, data_dir).street_map(), gap_ft)


def roundabout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each roundabout produces cross streets at its centroid, with the reason if it does not."""
    return map_checks.audit_roundabouts(Inputs(spark, data_dir).street_map())


def suspect_pairs(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Flag the cross streets that would make poor search entries, with the reasons."""
    return pair_reports.flag_suspect_pairs(named_pairs(Inputs(spark, data_dir, stored)))


def ambiguous_intersections(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Find street pairs that match multiple junctions in a region, which makes searches for them ambiguous."""
    return pair_reports.find_ambiguous_pairs(
        get_labelled_pairs(Inputs(spark, data_dir, stored), [REGIONS])
    )


def jurisdiction_totals(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Roll up junction and pair counts by region and ZIP code, to check a run's coverage."""
    return pair_reports.rollup_totals(
        materialize(
            get_labelled_pairs(Inputs(spark, data_dir, stored), with_names=False)
        )
    )


def approx_junction_density(
    spark: SparkSession,
    data_dir: str,
    tile_sizes_ft: tuple[int, ...] = (2640, 26400, 264000),
    stored: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct junctions and street names per map tile, at three zoom levels by default."""
    return pair_reports.estimate_tile_density(
        plain_pairs(Inputs(spark, data_dir, stored)), tile_sizes_ft
    )
