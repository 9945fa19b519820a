"""Tests for spatial bucketing, which enriches rows with lookup data without shuffling them for each join."""

import pytest

from junctura.operators import locate, lots
from junctura.operators.names import DICTIONARY_COLUMNS, attach_parts
from junctura.operators.pairing import build_street_pairs
from junctura.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.frames import frame
from tests.test_volume import make_two_box_faces
from tests.traffic import measure_shuffle, without_broadcasts


@pytest.mark.parametrize(("in_lots", "most_rows"), [(True, 300), (False, 3300)])
def test_enriches_stored_pairs_with_names_and_labels_within_shuffle_limit(
    spark, tmp_path, in_lots, most_rows
):
    session = without_broadcasts(spark)
    covers = [locate.FaceIndex.of(make_two_box_faces(session), ["town"]).cover()]
    dictionary_df = session.range(4).selectExpr(
        "string(id) AS raw_name", *(f"'{f}' || id AS {f}" for f in DICTIONARY_COLUMNS)
    )
    x_expr = "array(50D, 100D, 150D, -9e4D, NULL, double('inf'), -0D)[int(id % 7)] AS x"
    street_exprs = "string(id % 5) AS street_1", "string(nullif(id % 3, 2)) AS street_2"
    pairs_df = session.range(0, 3000, 1, 2).selectExpr(
        "id", *street_exprs, x_expr, "50D AS y"
    )
    with Warehouse(session, tmp_path / "100% of it").commit() as transaction:
        transaction.replace_lots("pairs", pairs_df, expected_rows=200_000)
    reopened_warehouse = Warehouse(session, tmp_path / "100% of it")
    stored_df = (
        reopened_warehouse.read_lots("pairs")
        if in_lots
        else reopened_warehouse.read("pairs")
    )

    actual, n_shuffled_rows = measure_shuffle(
        lambda: attach_parts(
            stored_df, dictionary_df, locate.build_label_lookup(covers)
        )
    )
    parts_by_name = {name: entry for name, *entry in collect_rows(dictionary_df)}
    null_parts = [None] * len(DICTIONARY_COLUMNS)
    expected = [
        (
            *row,
            *parts_by_name.get(row[1], null_parts),
            *parts_by_name.get(row[2], null_parts),
            {50: "Ash", 150: "Elm"}.get(row[3]),
        )
        for row in collect_rows(pairs_df)
    ]
    assert sorted(collect_rows(actual)) == expected
    assert n_shuffled_rows < most_rows
    assert session.sql("SHOW TABLES LIKE 'junctura*'").isEmpty()


def test_bucketed_read_includes_later_merges_and_appends(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.commit() as transaction:
        for name in ("merged", "appended"):
            transaction.replace_lots(name, spark.range(2), expected_rows=2)
    with warehouse.commit() as transaction:
        transaction.merge("merged", spark.range(1), spark.range(5, 6))
        transaction.append("appended", spark.range(5, 6))
    assert_same_rows(warehouse.read_lots("merged"), [(1,), (5,)])
    assert_same_rows(warehouse.read_lots("appended"), [(0,), (1,), (5,)])


def test_skewed_tiles_and_positions_are_split_into_buckets(spark, monkeypatch):
    monkeypatch.setattr(lots, "ROWS_PER_LOT", 100)
    x_expr = "array(5D, NULL, 64000D + id * 10)[int(id % 3)] AS x"
    bucketed_df, n_tasks = lots.with_spatial_buckets(
        spark.range(3000).selectExpr("id", x_expr, "5D AS y"), ["id"]
    )
    bucket_sizes = [
        size for _, size in collect_rows(bucketed_df.groupBy("_lot").count())
    ]
    assert sum(bucket_sizes) == 3000 and max(bucket_sizes) < 150 and n_tasks >= 30


def test_ways_with_conflicting_junction_positions_are_still_paired(spark):
    schema = "xstr_id string, lon double, lat double, names array<string>, has_null_name boolean"
    ways_df = frame(
        spark,
        schema,
        [("1", -122.0, 45.0, ["Ash"], False), ("1", -120.0, 45.0, ["Elm"], False)],
    )
    assert_same_rows(
        build_street_pairs(ways_df).drop("x", "y"),
        [("1", "Ash", "Elm"), ("1", "Elm", "Ash")],
    )
