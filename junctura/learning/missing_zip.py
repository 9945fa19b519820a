"""Impute ZIP codes for junctions that no postal source covers, using nearby labelled junctions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.geometry import distance
from junctura.functions.sql import exprs, literal
from junctura.learning.evaluation import is_held_out
from junctura.operators.grid import (
    points_to_segments,
    distinct_positions,
    find_nearest_hierarchical,
    within,
)
from junctura.operators.roundabouts import ID_PREFIX
from junctura.operators.skew import join_spread
from junctura.sources.scratch import materialize, materialize_with_metrics

VOTE_RADIUS_FT = 150.0
# Fallback grid sizes for junctions with no labelled neighbour. The largest cell far exceeds any service area.
CELL_SIZES_FT = [VOTE_RADIUS_FT * 4**level for level in range(9)]
_IS_HELD_OUT = is_held_out(f"bigint(ltrim('{ID_PREFIX}', xstr_id))")


def _predict_by_neighbour_vote(
    points: DataFrame, training_points: DataFrame
) -> DataFrame:
    """Return the ZIP code from an inverse-distance-weighted vote of nearby neighbours, and the nearest one's code."""
    return (
        within(points, points_to_segments(training_points), VOTE_RADIUS_FT)
        .groupBy("x", "y", "code")
        .agg(*exprs("sum(pow(distance + 10, -4)) AS votes", "min(distance) AS feet"))
        .groupBy("x", "y")
        .agg(
            *exprs(
                "min_by(code, struct(-votes, code)) AS voted",
                "min_by(code, struct(feet, code)) AS closest",
            )
        )
    )


def _predict_by_grid_fallback(
    points: DataFrame, training_points: DataFrame
) -> DataFrame:
    """Predict from the nearest centroid across grid levels, representing each cell by its most frequent ZIP code.

    Each point probes nine cells per level, regardless of how many junctions separate it from the nearest labelled area.
    """
    explode_sizes = f"explode({literal(CELL_SIZES_FT)}) AS size"
    cell_key = ["size", "cell_x", "cell_y"]
    centroids = (
        training_points.selectExpr("*", explode_sizes)
        .groupBy(
            *exprs(
                "size", "floor(x / size) AS cell_x", "floor(y / size) AS cell_y", "code"
            )
        )
        .agg(*exprs("count(*) AS n", "avg(x) AS x", "avg(y) AS y"))
        .groupBy(*cell_key)
        .agg(*exprs("min(struct(-n, code, x, y)) AS c"))
    )
    neighbour_offsets = [{"dx": dx, "dy": dy} for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    probes = (
        points.selectExpr("*", explode_sizes)
        .selectExpr("*", f"inline({literal(neighbour_offsets)})")
        .selectExpr(
            "x",
            "y",
            "size",
            "floor(x / size) + dx AS cell_x",
            "floor(y / size) + dy AS cell_y",
        )
    )
    nearest_code = (
        f"min_by(c.code, struct({distance('x - c.x', 'y - c.y')}, c.code)) AS guessed"
    )
    return (
        join_spread(probes.hint("merge"), centroids, cell_key)
        .groupBy("x", "y")
        .agg(*exprs(nearest_code))
    )


def infer_zip_codes(junctions: DataFrame) -> DataFrame:
    """Predict ZIP codes for held-out and unlabelled junctions (``xstr_id, x, y, zip_code``) from the remaining ones.

    For held-out junctions, ``baseline`` is the code of the nearest training junction, with no distance limit.
    """
    junctions = materialize(
        junctions.selectExpr("xstr_id", "x", "y", "nullif(zip_code, '') AS actual")
    )
    is_training = f"actual IS NOT NULL AND NOT {_IS_HELD_OUT}"
    is_isolated = "voted IS NULL AND actual IS NOT NULL"
    training_points = (
        junctions.filter(is_training).selectExpr("x", "y", "actual AS code").distinct()
    )
    targets = junctions.filter(f"NOT ({is_training})")
    votes = _predict_by_neighbour_vote(distinct_positions(targets), training_points)
    targets, metrics = materialize_with_metrics(
        targets.join(votes, ["x", "y"], "left"), f"count_if({is_isolated}) AS remote"
    )

    fallback_predictions = _predict_by_grid_fallback(
        distinct_positions(targets.filter("voted IS NULL")), training_points
    )
    if metrics["remote"]:
        nearest_codes = find_nearest_hierarchical(
            distinct_positions(targets.filter(is_isolated)),
            training_points,
            CELL_SIZES_FT[::2],
            "code",
        )
        targets = targets.join(nearest_codes, ["x", "y"], "left").withColumn(
            "closest", F.expr("coalesce(closest, code)")
        )
    return (
        targets.join(fallback_predictions, ["x", "y"], "left")
        .withColumn("any_code", training_points.agg(F.expr("min(code)")).scalar())
        .selectExpr(
            "xstr_id",
            "actual",
            "coalesce(voted, guessed, any_code) AS predicted",
            "closest AS baseline",
        )
    )
