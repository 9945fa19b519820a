"""Shared model utilities: the 20% holdout split, model persistence and accuracy reporting."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame

from junctura.sources.warehouse import Warehouse

M = TypeVar("M", bound=Model)


def is_held_out(id_expr: str) -> str:
    """Return SQL testing whether an example is held out from training. The split depends only on the row's own id."""
    return f"({id_expr} % 5 = 0)"


def save_and_reload(model: M, warehouse: Warehouse, name: str) -> M:
    """Overwrite the saved model and reload it, so that predictions come from the persisted version."""
    with warehouse.commit() as transaction:
        model.save(transaction.replace_folder(name))
    return type(model).load(warehouse.folder(name))


def build_accuracy_report(
    predictions: DataFrame, label_col: str = "actual", prediction_col: str = "predicted"
) -> DataFrame:
    """Compute the accuracy of the model and of the ``baseline`` column over rows with a non-null label."""
    return predictions.filter(f"{label_col} IS NOT NULL").selectExpr(
        "count(*) AS n_held_out",
        f"avg(int({label_col} <=> {prediction_col})) AS accuracy",
        f"avg(int({label_col} <=> baseline)) AS baseline_accuracy",
    )
