"""Predict a way's road class from its other tags, name and geometry."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from junctura.functions.sql import exprs, literal
from junctura.learning.evaluation import is_held_out
from junctura.operators.lines import describe_ways, way_segments
from junctura.operators.ways import highway_members, filter_tags
from junctura.sources.tables import StreetMap

# Tags used as features, either by value or by presence alone.
VALUE_TAG_KEYS = ("surface", "lanes", "oneway", "junction", "bridge", "tunnel")
PRESENCE_TAG_KEYS = ("name", "name_1", "alt_name")
IS_TRAINING = f"actual IS NOT NULL AND NOT {is_held_out('way_id')}"


def build_road_examples(street_map: StreetMap) -> DataFrame:
    """Return each highway's nullable label ``actual`` and feature tokens ``traits``, which never use any label."""
    nodes, way_nodes, way_tags = street_map

    def tag_value(key: str) -> str:
        return f"min(IF(k = '{key}', coalesce(v, ''), NULL))"

    feature_exprs = {
        **{key: tag_value(key) for key in VALUE_TAG_KEYS},
        **{key: f"string(bool_or(k = '{key}'))" for key in PRESENCE_TAG_KEYS},
        "speed": f"regexp_extract({tag_value('maxspeed')}, '[0-9]+', 0)",
        "ending": f"lower(substring_index(trim({tag_value('name')}), ' ', -1))",
    }
    tokens = ", ".join(
        f"concat('{name}=', coalesce({expr}, '-'))"
        for name, expr in feature_exprs.items()
    )
    label_expr = "min(IF(k = 'highway', v, NULL)) AS actual"
    highways = (
        filter_tags(
            way_tags, ["highway", "maxspeed", *VALUE_TAG_KEYS, *PRESENCE_TAG_KEYS]
        )
        .groupBy("way_id")
        .agg(
            *exprs(
                "bool_or(k = 'highway') AS is_highway",
                label_expr,
                f"array({tokens}) AS tags",
            )
        )
        .filter("is_highway")
    )
    shape_stats = describe_ways(
        way_segments(highway_members(way_nodes, way_tags), nodes)
    )
    shape_tokens = """array(
        concat_ws('=', 'length', string(floor(2 * log2(1 + length_ft)))),
        concat_ws('=', 'points', string(floor(2 * log2(n_points)))),
        concat_ws('=', 'closed', string(is_closed)))"""
    return highways.join(shape_stats, "way_id", "left").selectExpr(
        "way_id", "actual", f"concat(tags, {shape_tokens}) AS traits"
    )


def fit_road_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression on the hashed feature tokens of the training split."""
    stages = [
        StringIndexer(
            inputCol="road_class", outputCol="label", stringOrderType="frequencyDesc"
        ),
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=4096, binary=True
        ),
        LogisticRegression(
            family="multinomial", maxIter=25, regParam=0.001, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.filter(IS_TRAINING).withColumnRenamed("actual", "road_class")
    )


def predict_road_classes(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict held-out and unlabelled ways, with the majority class as ``baseline``. Both are NULL without a model."""
    targets = examples.filter(f"NOT ({IS_TRAINING})")
    if model is None:
        default_columns = (
            "string(NULL) AS predicted",
            "0D AS confidence",
            "string(NULL) AS baseline",
        )
        return targets.selectExpr("way_id", "actual", *default_columns)
    classes = list(model.stages[0].labels)
    return (
        PipelineModel(model.stages[1:])
        .transform(targets)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            "way_id",
            "actual",
            f"{literal(classes)}[int(prediction)] AS predicted",
            "array_max(chances) AS confidence",
            f"{literal(classes[0])} AS baseline",
        )
    )
