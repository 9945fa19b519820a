"""Jobs that train a model, store its predictions and report its held-out accuracy in ``<name>_accuracy``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.config import ZIPS
from junctura.learning import abbreviations, missing_zip, road_class, search_pick
from junctura.learning.evaluation import (
    build_accuracy_report,
    is_held_out,
    save_and_reload,
)
from junctura.plans.common import (
    get_labelled_pairs,
    named_pairs,
    plain_pairs,
    load_rule_book,
)
from junctura.session import run_concurrently
from junctura.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import Warehouse, publish_table


def _store_predictions(
    warehouse: Warehouse, name: str, predictions: DataFrame, *eval_columns: str
) -> DataFrame:
    stored = warehouse.replace(f"{name}_predictions", predictions)
    warehouse.replace(f"{name}_accuracy", build_accuracy_report(stored, *eval_columns))
    return stored.drop("baseline")


def learn_road_class(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a road classifier on each way's other tags, name and geometry, to impute or flag highway values."""
    warehouse = Warehouse(spark, output)
    with scratch_scope():
        examples, metrics = materialize_with_metrics(
            road_class.build_road_examples(Inputs(spark, data_dir).street_map()),
            f"count_if({road_class.IS_TRAINING}) AS n",
        )
        model = None
        if metrics["n"]:
            model = save_and_reload(
                road_class.fit_road_classifier(examples), warehouse, "road_class_model"
            )
        return _store_predictions(
            warehouse, "road_class", road_class.predict_road_classes(examples, model)
        )


def learn_search_pick(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_ft: float = 300.0,
) -> DataFrame:
    """Train on user selections to predict a search's intended intersection, despite typos and imprecise positions."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    with scratch_scope():
        searches, pairs = run_concurrently(
            spark,
            lambda: materialize(
                search_pick.get_labelled_searches(
                    inputs["search_requests"], load_rule_book(inputs)
                )
            ),
            lambda: named_pairs(inputs),
        )
        candidates = materialize(
            search_pick.build_pick_candidates(searches, pairs, radius_ft)
        )
        training, metrics = materialize_with_metrics(
            search_pick.build_pick_training_rows(candidates),
            "min(label) < max(label) AS varies",
        )
        model = None
        if metrics["varies"]:
            model = save_and_reload(
                search_pick.fit_pick_model(training), warehouse, "search_pick_model"
            )
        predictions = search_pick.predict_picks(candidates, model)
        return _store_predictions(
            warehouse, "search_pick", predictions, "picked_node_id", "predicted_node_id"
        )


def learn_missing_zip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer ZIP codes for junctions that no postal source labels, using nearby labelled junctions."""
    with scratch_scope():
        pairs = get_labelled_pairs(Inputs(spark, data_dir), [ZIPS], with_names=False)
        junctions = (
            pairs.filter("x IS NOT NULL")
            .select("xstr_id", "x", "y", "zip_code")
            .distinct()
        )
        return _store_predictions(
            Warehouse(spark, output),
            "missing_zip",
            missing_zip.infer_zip_codes(junctions),
        )


def learn_abbreviations(
    spark: SparkSession, data_dir: str, output: str | None = None, min_names: int = 2
) -> DataFrame:
    """Propose abbreviation and rewrite rules from aliases, adjacent ways and search queries."""
    inputs = Inputs(spark, data_dir)
    with scratch_scope():
        spelling_pairs = abbreviations.build_spelling_pairs(
            inputs["way_tags"], plain_pairs(inputs), inputs["search_requests"]
        )
        return publish_table(
            abbreviations.propose_rules(
                spelling_pairs, load_rule_book(inputs), min_names
            ),
            output,
            "proposed_rules",
        )


def learn_variant_rules(
    spark: SparkSession, data_dir: str, output: str | None = None, min_names: int = 2
) -> DataFrame:
    """Propose rules for the abbreviations and initials in ``name_variants``, and evaluate them on held-out ways."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    rule_book = load_rule_book(inputs)
    held_out = is_held_out("way_id")
    with scratch_scope():
        variant_pairs = materialize(
            abbreviations.build_variant_pairs(
                *inputs.several("way_tags", "name_variants")
            )
        )
        proposals = abbreviations.propose_rules(
            variant_pairs.filter(f"NOT {held_out}"), rule_book, min_names
        )
        stored = warehouse.replace("variant_rules", proposals)
        warehouse.replace(
            "variant_rules_accuracy",
            abbreviations.compute_rule_coverage(
                variant_pairs.filter(held_out), stored, rule_book
            ),
        )
    return stored
