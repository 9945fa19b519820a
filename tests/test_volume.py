"""Test that operations limit shuffle volume, memory use and storage size while returning correct results."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from junctura.functions.geometry import POLYGON_TYPE, signed_area
from junctura.kernels.graph import contract
from junctura.operators import history, locate, sieve
from junctura.operators.name_reports import find_similar_names
from junctura.operators.names import DICTIONARY_COLUMNS, NAME_PARTS, attach_parts
from junctura.operators.overlay import covered_faces, dissolve, overlay
from junctura.operators.roundabouts import (
    junction_nodes,
    find_named_chain_ways,
    roundabout_chains,
)
from junctura.operators.search import geocode
from junctura.plans.common import get_labelled_pairs
from junctura.sources.scratch import materialize
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.frames import box, frame, ring
from tests.traffic import (
    _find_exchanges,
    make_long_road_map,
    make_rename_edits,
    measure_shuffle,
    without_broadcasts,
)


def test_similar_name_search_does_not_shuffle_spurious_candidates(spark):
    rng = random.Random(1)
    names = sorted({"".join(rng.choices("abcde", k=14)) for _ in range(1500)})
    names_df = frame(
        without_broadcasts(spark), "name string", zip(names := [*names, f"{names[0]}a"])
    )
    result_df, shuffled_rows = measure_shuffle(
        lambda: find_similar_names(names_df, 0.7)
    )
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    scores = [
        (a, b, len(p & q) / len(p | q))
        for a, p in trigrams.items()
        for b, q in trigrams.items()
        if a < b
    ]
    assert_same_rows(result_df, [row for row in scores if row[2] >= 0.7])
    # A name has up to 12 trigrams and 21 signatures.
    assert shuffled_rows < 33 * len(names)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("max_listed", "max_words"), [(1000, 1000), (0, 1000), (0, 1)])
def test_bloom_filter_join_is_exact_regardless_of_saturation(
    spark, monkeypatch, how, max_listed, max_words
):
    monkeypatch.setattr(sieve, "MAX_LISTED", max_listed)
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    session = without_broadcasts(spark)
    large_df = session.range(6000).selectExpr(
        "id AS value", "nullif(id % 3000, 7) AS key"
    )
    small_df = session.range(90).selectExpr(
        "nullif(int(id % 80) * 50, 100) AS key", "id AS mark"
    )
    result_df, shuffled_rows = measure_shuffle(
        lambda: sieve.bloom_filter_join(large_df, small_df, "key", how)
    )
    assert_same_rows(result_df, collect_rows(large_df.join(small_df, "key", how)))
    assert shuffled_rows < (1000 if max_words > 1 else 7000)


def test_roundabouts_are_found_without_shuffling_the_map(spark):
    session = without_broadcasts(spark)
    street_map = make_long_road_map(session, 5000)
    street_map = street_map._replace(
        way_nodes=street_map.way_nodes.union(
            session.sql("VALUES (3, 100, 0), (3, 102, 1)")
        ),
        way_tags=street_map.way_tags.union(
            session.sql("VALUES (3, 'junction', 'roundabout')")
        ),
    )
    result_df, shuffled_rows = measure_shuffle(
        lambda: junction_nodes(roundabout_chains(street_map), street_map)
    )
    assert_same_rows(result_df.select("xstr_id", "node_id"), [("j3", 101)])
    assert shuffled_rows < 1000


def make_two_box_faces(spark):
    boxes = [("Ash", [box(0, 0, 100, 100)]), ("Elm", [box(100, 0, 200, 100)])]
    faces_df = overlay(frame(spark, f"name string, geom {POLYGON_TYPE}", boxes))
    return faces_df.selectExpr(
        "*", "array_min(covers.name) AS town", "lower(array_min(covers.name)) AS code"
    )


def test_rows_are_shuffled_once_for_all_covers(spark):
    session = without_broadcasts(spark)
    faces_df = make_two_box_faces(session)
    covers = [
        locate.FaceIndex.of(faces_df, [label]).cover() for label in ("town", "code")
    ]
    x_expr = "array(50D, 100D, 150D, 900D, NULL, double('NaN'))[int(id % 6)] AS x"
    points_df = session.range(3000).selectExpr(
        "'stale' AS town", "id", x_expr, "50D AS y"
    )
    result_df, shuffled_rows = measure_shuffle(
        lambda: locate.label_by_position(points_df, covers)
    )
    assert_same_rows(
        result_df.drop("x"),
        collect_rows(locate.label_points(points_df, covers).drop("x")),
    )
    assert shuffled_rows < 3300


def test_reversed_street_pairs_add_little_shuffle_overhead(spark):
    session = without_broadcasts(spark)
    field_exprs = (f"'{field}' || id AS {field}" for field in DICTIONARY_COLUMNS)
    dictionary_df = session.range(90).selectExpr(
        "md5(string(id)) AS raw_name", *field_exprs
    )
    name_exprs = (
        f"md5(string(nullif(pmod(xxhash64(id, {n}), 100), 99))) AS {name}"
        for n, name in enumerate("ab")
    )
    crossings_df = session.range(0, 5000, 1, 1).selectExpr(
        "sha2(string(id), 512) AS xstr_id", *name_exprs
    )
    one_order_df = crossings_df.toDF("xstr_id", "street_1", "street_2")
    both_orders_df = crossings_df.selectExpr(
        "xstr_id", "stack(2, a, b, b, a) AS (street_1, street_2)"
    )
    _, one_order_bytes = measure_shuffle(
        lambda: attach_parts(one_order_df, dictionary_df), "Bytes"
    )
    result_df, both_orders_bytes = measure_shuffle(
        lambda: attach_parts(both_orders_df, dictionary_df), "Bytes"
    )
    parts = {name: entry for name, *entry in collect_rows(dictionary_df)}
    null_parts = [None] * len(DICTIONARY_COLUMNS)
    assert_same_rows(
        result_df,
        [
            (n, a, b, *parts.get(a, null_parts), *parts.get(b, null_parts))
            for n, a, b in collect_rows(both_orders_df)
        ],
    )
    assert both_orders_bytes < 1.3 * one_order_bytes


def test_edge_partition_contraction_has_low_memory_overhead():
    endpoints = np.arange(400_000).reshape(-1, 2).T.copy()
    edges = pa.record_batch([*endpoints, *-endpoints], ["a", "b", "draw_a", "draw_b"])
    baseline_bytes = pa.total_allocated_bytes()
    n_vertices = 0
    n_partitions = 0
    for batch in contract(len(edges), [edges[:70_000], edges[70_000:]]):
        assert pa.total_allocated_bytes() - baseline_bytes < 1.2 * edges.nbytes
        vertex, min_vertex, leader, priority, is_partition_start = map(
            np.asarray, batch.columns
        )
        assert (
            (min_vertex == vertex & ~1).all()
            and (leader == vertex | 1).all()
            and (priority == -leader).all()
        )
        n_vertices = n_vertices + len(batch)
        n_partitions = n_partitions + is_partition_start.sum()
    assert (n_vertices, n_partitions) == (endpoints.size, 1)


def test_intermediate_and_result_tables_are_well_compressed(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1)
    for stored_df in (materialize(df), Warehouse(spark, tmp_path).replace("ids", df)):
        (path,) = stored_df.inputFiles()
        assert (
            pq.read_metadata(path).row_group(0).column(0).total_compressed_size
            < 2 * 50_000
        )


def test_pending_merges_do_not_shuffle_the_stored_rows(spark, tmp_path):
    session = without_broadcasts(spark)
    warehouse, expected = Warehouse(session, tmp_path), dict.fromkeys(range(5000), 0)
    warehouse.replace("rows", session.range(5000).selectExpr("id", "0 AS version"))
    for version, (stale_ids, added_ids) in enumerate(
        [([1, 2, 3], [1, 2]), ([2, 3], [3]), ([1, 4], [1, -1])], 1
    ):
        with warehouse.commit() as transaction:
            added_df = frame(
                session, "id long, version int", [(key, version) for key in added_ids]
            )
            transaction.merge(
                "rows", frame(session, "id long", zip(stale_ids)), added_df
            )
        expected = {
            key: value for key, value in expected.items() if key not in stale_ids
        } | dict.fromkeys(added_ids, version)
    result_df, shuffled_rows = measure_shuffle(lambda: warehouse.read("rows"))
    assert_same_rows(result_df, list(expected.items()))
    assert shuffled_rows < 100


def test_nulling_sliver_labels_does_not_shuffle_faces(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    faces_df = session.range(50_000).selectExpr(
        "string(least(id, 3)) AS town", "0.5D AS area"
    )
    result_df, shuffled_rows = measure_shuffle(
        lambda: locate.without_specks(faces_df, ["town"])
    )
    assert_same_rows(result_df.groupBy("town").count(), [(None, 3), ("3", 49_997)])
    assert shuffled_rows < 1000


def test_map_history_shuffles_only_edited_rows(spark):
    session = without_broadcasts(spark)
    nodes_df, shuffled_rows = measure_shuffle(
        lambda: history.build_map_history(
            make_long_road_map(session, 5000), *make_rename_edits(session)
        ).nodes
    )
    assert_same_rows(
        nodes_df.select("id", "until"),
        [(n, 1 if n == 7 else history.OPEN_PERIOD_END) for n in range(5001)],
    )
    assert shuffled_rows < 100


def test_small_geocode_batch_does_not_shuffle_the_index(spark):
    session = without_broadcasts(spark)
    match_exprs = (
        "'' AS hint",
        "1L AS n",
        "struct(string(id) AS xstr_id, 0D AS x, 0D AS y) AS first",
    )
    index_df = session.range(5000).selectExpr(
        "'ash' AS label_1", "string(id) AS label_2", *match_exprs
    )
    requests = [(1, "ash", "7", None), (2, "ash", "7", "Moor"), (3, None, "7", None)]
    requests_df = frame(
        session,
        "request_id long, label_1 string, label_2 string, city_hint string",
        requests,
    )
    result_df, shuffled_rows = measure_shuffle(lambda: geocode(requests_df, index_df))
    assert_same_rows(
        result_df.drop("x", "y"),
        [(1, "unique", 1, "7"), (2, "none", 0, None), (3, "unparsed", 0, None)],
    )
    assert shuffled_rows < 100


def test_segment_split_points_are_shuffled_once_for_sorting(spark):
    session = without_broadcasts(spark)
    index = locate.FaceIndex.of(make_two_box_faces(session), ["town"])
    segments_df = session.range(1000).selectExpr(
        "id", "90D AS x1", "50D AS y1", "130D AS x2", "50D AS y2"
    )
    result_df, shuffled_rows = measure_shuffle(
        lambda: locate.split_and_label_segments(segments_df, ["id"], [index])
    )
    assert_same_rows(
        result_df,
        [
            (n, *subsegment)
            for n in range(1000)
            for subsegment in ((10.0, "Ash"), (30.0, "Elm"))
        ],
    )
    assert shuffled_rows < 7500


def test_small_polygons_are_dissolved_without_shuffling_vertices(spark):
    sawtooth_ring = ring(
        *((100 + n, 100 + n % 2) for n in range(301)), (400, 300), (100, 300)
    )
    faces_df = covered_faces(
        frame(
            without_broadcasts(spark),
            f"name string, geom {POLYGON_TYPE}",
            [("Ash", [sawtooth_ring])],
        ),
        ["name"],
    )
    result_df, shuffled_rows = measure_shuffle(lambda: dissolve(faces_df, ["name"]))
    assert_same_rows(
        result_df.selectExpr("name", signed_area("geom")), [("Ash", 300 * 199.5)]
    )
    assert shuffled_rows < 20


def test_new_pairs_are_named_and_labelled_without_being_shuffled(spark, town):
    session = without_broadcasts(spark)
    labelled_df = get_labelled_pairs(Inputs(session, town))
    execution = labelled_df._jdf.queryExecution()
    assert execution.toRdd().count() > 0
    exchange_columns = [
        exchange.schema().fieldNames()
        for exchange in _find_exchanges(execution.executedPlan())
    ]
    assert exchange_columns and not any(
        "xstr_id" in columns for columns in exchange_columns
    )


def test_chains_far_from_named_chains_are_pruned_before_the_shuffle(spark):
    session = without_broadcasts(spark)
    endpoint_exprs = "id / 1e4 AS x1", "45D AS y1", "(id + 1) / 1e4 AS x2", "45D AS y2"
    long_chain_df = session.range(2000).selectExpr(
        "1L AS way_id", "int(id) AS sequence_id", *endpoint_exprs, "1L AS line_id"
    )
    short_chain_df = session.range(5, 6).selectExpr("2L", "0", *endpoint_exprs, "2L")
    tags_df = frame(
        session, "way_id long, k string, v string", [(2, "name", "Ash Circle")]
    )
    result_df, shuffled_rows = measure_shuffle(
        lambda: find_named_chain_ways(long_chain_df.union(short_chain_df), tags_df)
    )
    assert_same_rows(result_df, [(1, 2), (2, 2)])
    assert shuffled_rows < 200
