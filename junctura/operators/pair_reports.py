"""Reports over cross-street pairs enriched with parsed name parts and, where needed, region and ZIP code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from junctura.functions.geometry import distance
from junctura.functions.sql import exprs, literal
from junctura.operators.junctions import PAIR_KEY
from junctura.operators.roundabouts import IS_ROUNDABOUT
from junctura.sources.scratch import materialize

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13


def build_gazetteer(pairs: DataFrame) -> DataFrame:
    """Return one row per street and region with its counts, main ZIP code and the bounding box of its junctions."""
    key = ["street", "region"]
    street_junctions = materialize(
        pairs.filter("s1_label_text IS NOT NULL AND region != ''").selectExpr(
            "s1_label_text AS street",
            "region",
            "zip_code",
            "xstr_id",
            "x",
            "y",
            "street_1",
            "s2_label_text",
        )
    )
    # All rows of a junction share one ZIP code, so the distinct counts per ZIP code can be summed.
    location_stats = (
        street_junctions.groupBy(*key, "zip_code")
        .agg(
            *exprs(
                "count(DISTINCT xstr_id) AS n",
                *(
                    f"{agg}({axis}) AS {axis}_{agg}"
                    for agg in ("min", "max")
                    for axis in "xy"
                ),
            )
        )
        .groupBy(*key)
        .agg(
            *exprs(
                "sum(n) AS n_junctions",
                "min_by(zip_code, IF(zip_code != '', struct(-n, zip_code), NULL)) AS main_zip",
                *(
                    f"{agg}({axis}_{agg}) AS {axis}_{agg}"
                    for agg in ("min", "max")
                    for axis in "xy"
                ),
            )
        )
    )
    name_stats = street_junctions.groupBy(*key).agg(
        *exprs(
            "count(DISTINCT s2_label_text) AS n_cross_streets",
            "count(DISTINCT street_1) AS n_spellings",
        )
    )
    return location_stats.join(name_stats, key).select(
        *key,
        "n_junctions",
        "n_cross_streets",
        "n_spellings",
        "main_zip",
        "x_min",
        "y_min",
        "x_max",
        "y_max",
    )


def rollup_totals(pairs: DataFrame) -> DataFrame:
    """Roll up counts by region and ZIP code, by region, and overall. Empty input still yields the grand total row."""
    count_aggs = exprs(
        "count(*) AS n_pairs",
        "count(DISTINCT xstr_id) AS n_junctions",
        f"count(DISTINCT xstr_id) FILTER (WHERE {IS_ROUNDABOUT}) AS n_roundabouts",
        "count(DISTINCT street_1) AS n_streets",
    )
    levels = "stack(2, 'zip', zip_code, 'region', string(NULL)) AS (level, zip_code)"
    subtotals = (
        pairs.selectExpr("xstr_id", "street_1", "region", levels)
        .groupBy("level", "region", "zip_code")
        .agg(*count_aggs)
    )
    return subtotals.union(
        pairs.agg(*count_aggs).selectExpr("'all'", "string(NULL)", "string(NULL)", "*")
    )


def find_ambiguous_pairs(pairs: DataFrame) -> DataFrame:
    """Return display name pairs that match multiple junctions in a region, with the spread of those junctions."""
    label_1 = "lower(s1_label_text)"
    label_2 = "lower(s2_label_text)"
    bbox_diagonal = distance("max(x) - min(x)", "max(y) - min(y)")
    return (
        pairs.filter(f"region != '' AND {label_1} != {label_2}")
        .groupBy(
            *exprs(
                f"least({label_1}, {label_2}) AS street_a",
                f"greatest({label_1}, {label_2}) AS street_b",
                "region",
            )
        )
        .agg(
            *exprs(
                "count(DISTINCT xstr_id) AS n_junctions",
                f"{bbox_diagonal} AS spread_ft",
            )
        )
        .filter("n_junctions > 1")
    )


def flag_suspect_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs that have no reverse pair, identical labels after abbreviation, or an unparsed or hidden name."""
    reversed_pairs = pairs.selectExpr(
        "xstr_id", "street_2 AS street_1", "street_1 AS street_2", "true AS is_mirrored"
    )
    return (
        pairs.join(reversed_pairs, PAIR_KEY, "left")
        .selectExpr(
            *PAIR_KEY,
            "is_mirrored IS NULL AS one_sided",
            "coalesce(lower(s1_label_text) = lower(s2_label_text), false) AS same_label",
            "s1_label_text IS NULL OR s2_label_text IS NULL AS unparsed",
            "s1_label <=> false OR s2_label <=> false AS hidden",
        )
        .filter("one_sided OR same_label OR unparsed OR hidden")
    )


def build_search_documents(pairs: DataFrame) -> DataFrame:
    """Build one document per junction with coordinates and at least two visible streets, all listed in its title."""
    location_cols = ["region", "zip_code", "x", "y"]
    return (
        pairs.filter("x IS NOT NULL")
        .selectExpr(
            "xstr_id",
            *location_cols,
            "stack(2, s1_label_text, s1_label, s2_label_text, s2_label) AS (street, is_shown)",
        )
        .filter("is_shown")
        .groupBy("xstr_id", *location_cols)
        .agg(*exprs("sort_array(collect_set(street)) AS streets"))
        .filter("size(streets) > 1")
        .selectExpr(
            "xstr_id",
            "array_join(streets, ' & ') AS title",
            "size(streets) AS n_streets",
            *location_cols,
        )
    )


def estimate_tile_density(pairs: DataFrame, tile_sizes_ft: Sequence[int]) -> DataFrame:
    """Count rows and estimate distinct junctions and streets per tile.

    Larger tiles merge the HyperLogLog sketches of the smallest tiles.
    """
    min_size = min(tile_sizes_ft)
    if any(size % min_size for size in tile_sizes_ft):
        raise ValueError("every tile size must be a multiple of the smallest")
    sketch_cols = {"est_junctions": "xstr_id", "est_streets": "street_1"}
    return (
        pairs.filter("x IS NOT NULL")
        .groupBy(
            *exprs(
                *(f"floor({axis} / {min_size}) * {min_size} AS {axis}" for axis in "xy")
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_pairs",
                *(
                    f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS}) AS {alias}"
                    for alias, column in sketch_cols.items()
                ),
            )
        )
        .selectExpr("*", f"explode({literal(list(tile_sizes_ft))}) AS tile_ft")
        .groupBy(
            *exprs(
                "tile_ft",
                "floor(x / tile_ft) AS tile_x",
                "floor(y / tile_ft) AS tile_y",
            )
        )
        .agg(
            *exprs(
                "sum(n_pairs) AS n_pairs",
                *(
                    f"hll_sketch_estimate(hll_union_agg({alias})) AS {alias}"
                    for alias in sketch_cols
                ),
            )
        )
    )
