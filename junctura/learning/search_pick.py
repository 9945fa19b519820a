"""Predict which nearby intersection a search refers to, using past user picks as labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from junctura.functions.geometry import is_finite
from junctura.functions.sql import with_columns_evaluated_once, exprs, literal
from junctura.learning.evaluation import is_held_out
from junctura.operators.grid import points_to_segments, within
from junctura.operators.roundabouts import IS_ROUNDABOUT
from junctura.operators.search import deduplicate_requests, parse_searches, with_sides
from junctura.operators.skew import join_spread
from junctura.rules import RuleBook
from junctura.sources.scratch import materialize

# Maximum edit distance at which one side of a query still matches a street name.
MAX_EDIT_DISTANCE = 3
SPELLINGS_PER_BLOCK = 256
IS_HELD_OUT = is_held_out("request_id")
# Candidate features: distance from the search, and the edit distances of the better and worse matching query sides.
FEATURES = (
    "feet / 100",
    "pow(feet / 100, 2)",
    "int(best = 0)",
    "int(best <= 1)",
    f"int(best <= {MAX_EDIT_DISTANCE})",
    "int(worst = 0)",
    "int(worst <= 1)",
    f"int(worst <= {MAX_EDIT_DISTANCE})",
)


def get_labelled_searches(requests: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return deduplicated searches that have a pick and a position, with both sides as typed and as display text."""
    labelled = requests.filter(
        f"picked_node_id IS NOT NULL AND {is_finite('geom.x', 'geom.y')}"
    )
    searches = with_sides(
        deduplicate_requests(labelled, "query_text", "picked_node_id", "geom.*")
    ).selectExpr(
        "* EXCEPT (side_1, side_2)",
        "lower(coalesce(side_1, trim(query_text))) AS typed_1",
        "lower(side_2) AS typed_2",
    )
    return parse_searches(searches, rule_book)


def build_spelling_blocks(
    street_pairs: DataFrame, block_size: int = SPELLINGS_PER_BLOCK
) -> DataFrame:
    """Collect street name ``spellings`` per node junction, splitting skewed nodes into rows of about ``block_size``."""
    spellings = "array(lower(street_1), lower(s1_label_text), lower(street_2), lower(s2_label_text))"
    node_spellings = materialize(
        street_pairs.filter(f"NOT {IS_ROUNDABOUT}")
        .selectExpr(
            "try_cast(xstr_id AS bigint) AS node_id",
            "x",
            "y",
            f"explode({spellings}) AS spelling",
        )
        .distinct()
    )
    skewed_nodes = (
        node_spellings.groupBy("node_id")
        .agg(*exprs(f"ceil(count(*) / {block_size}) AS n_blocks"))
        .filter("n_blocks > 1")
    )
    return (
        join_spread(node_spellings, skewed_nodes, "node_id", "left")
        .groupBy(
            "node_id", "x", "y", *exprs("pmod(xxhash64(spelling), n_blocks) AS block")
        )
        .agg(*exprs("collect_list(spelling) AS spellings"))
        .drop("block")
    )


def build_pick_candidates(
    searches: DataFrame,
    street_pairs: DataFrame,
    radius_ft: float,
    block_size: int = SPELLINGS_PER_BLOCK,
) -> DataFrame:
    """Return one row per search and node junction within the radius, with each side's edit distance to its names.

    Each spelling block of a skewed node is compared separately, then the minimum edit distance per side is taken.
    """

    def min_edit_distance(side: int) -> str:
        distances = ", ".join(
            f"nullif(levenshtein({prefix}_{side}, s, {MAX_EDIT_DISTANCE}), -1)"
            for prefix in ("typed", "label")
        )
        return f"""IF(array_contains(spellings, label_{side}), 0,
            coalesce(array_min(transform(spellings, s -> least({distances}))), {MAX_EDIT_DISTANCE + 1}))"""

    candidates = within(
        searches,
        points_to_segments(
            materialize(build_spelling_blocks(street_pairs, block_size))
        ),
        radius_ft,
    )
    min_edits = "min(edits_1), min(edits_2)"
    return (
        with_columns_evaluated_once(
            candidates, edits_1=min_edit_distance(1), edits_2=min_edit_distance(2)
        )
        .groupBy("request_id", "picked_node_id", "node_id", *exprs("distance AS feet"))
        .agg(*exprs(f"least({min_edits}) AS best", f"greatest({min_edits}) AS worst"))
    )


def build_pick_training_rows(candidates: DataFrame) -> DataFrame:
    """Aggregate training candidates into weighted rows by features and label, rounding distance to the nearest foot."""
    return (
        candidates.filter(f"NOT {IS_HELD_OUT}")
        .groupBy(
            *exprs(
                "rint(feet) AS feet",
                "best",
                "worst",
                "double(node_id = picked_node_id) AS label",
            )
        )
        .count()
        .selectExpr(
            "label",
            "double(count) AS weight",
            f"array({', '.join(FEATURES)}) AS features",
        )
    )


def fit_pick_model(training_rows: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression for the probability that a candidate is picked."""
    vectors = training_rows.withColumn("features", array_to_vector("features"))
    return LogisticRegression(
        family="binomial", weightCol="weight", maxIter=20, regParam=1e-5
    ).fit(vectors)


def predict_picks(
    candidates: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return the top candidate per held-out search. The nearest is the ``baseline`` and the no-model fallback."""
    weights = (
        [0.0] * len(FEATURES)
        if model is None
        else model.coefficients.toArray().tolist()
    )
    score = " + ".join(
        f"{literal(weight)} * {feature}" for weight, feature in zip(weights, FEATURES)
    )
    return (
        candidates.filter(IS_HELD_OUT)
        .groupBy("request_id")
        .agg(
            *exprs(
                "count(*) AS n_candidates",
                "min(picked_node_id) AS picked_node_id",
                f"min_by(node_id, struct(-({score}), feet, node_id)) AS predicted_node_id",
                "min_by(node_id, struct(feet, node_id)) AS baseline",
            )
        )
    )
