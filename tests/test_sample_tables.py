"""Run jobs on the sample tables, comparing results with reference SQL and evaluating models on held-out rows."""

import math
from collections import Counter
from datetime import UTC, datetime
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow.compute as pc
import pytest

from junctura.cli import discover_jobs
from junctura.sources.tables import SCHEMAS
from junctura.sources.warehouse import Warehouse
from tests.brute_force.expected import ExpectedResults, position
from tests.brute_force.shapes import Segments
from tests.brute_force.streets import least
from tests.compare import assert_same_rows, collect_rows
from tests.odd_town import write_tables

JOBS = discover_jobs()
SQL_STATEMENTS = {
    path.name.removesuffix(".sql"): path.read_text()
    for path in (files("junctura.plans") / "sql").iterdir()
}


@pytest.fixture(scope="module")
def sample(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def truth(sample):
    return ExpectedResults(sample)


@pytest.fixture(scope="module")
def altered(sample, truth, tmp_path_factory):
    """Copy the sample with the held-out road classes and search picks replaced, to detect label leakage."""
    altered_dir = tmp_path_factory.mktemp("altered")
    tags = [
        (
            r | {"v": "other"}
            if r["k"] == "highway" and r["v"] and r["way_id"] % 5 == 0
            else r
        )
        for r in truth.table("way_tags")
    ]
    requests = [
        (
            r | {"picked_node_id": 1}
            if r["picked_node_id"] and r["request_id"] % 5 == 0
            else r
        )
        for r in truth.requests
    ]
    write_tables(
        altered_dir,
        {
            "way_tags": [r.values() for r in tags],
            "search_requests": [r.values() for r in requests],
        },
    )
    for name in SCHEMAS.keys() - {"way_tags", "search_requests"}:
        (altered_dir / f"{name}.parquet").symlink_to(sample / f"{name}.parquet")
    return altered_dir


@pytest.fixture(scope="module")
def results(request, spark, sample, altered, pool, tmp_path_factory):
    """Submit the jobs the selected tests need and return a (result table, warehouse) lookup by job and dataset."""

    def run_job(job, input_dir, output_dir):
        writes_output = "output" in JOBS[job].__annotations__
        return JOBS[job](
            spark, str(input_dir), *[output_dir] * writes_output
        ).toArrow(), Warehouse(spark, output_dir)

    marks = [
        mark for item in request.session.items for mark in item.iter_markers("runs")
    ]
    job_runs = [
        (mark.args[0], input_dir)
        for mark in marks
        for input_dir in (sample, altered)[: 1 + len(mark.kwargs)]
    ]
    futures = {
        key: pool.submit(run_job, *key, tmp_path_factory.mktemp("out"))
        for key in dict.fromkeys(job_runs)
    }
    return lambda job, input_dir=sample: futures[job, input_dir].result()


@pytest.mark.runs("learn_road_class", also_altered=True)
def test_road_class_model_beats_baseline_without_leakage(results, truth, altered):
    table, warehouse = results("learn_road_class")
    classes = {
        way: least(truth.map.values(way, "highway")) for way in truth.map.highways
    }
    assert {row[:2] for row in collect_rows(table)} == {
        (way, c) for way, c in classes.items() if c is None or way % 5 == 0
    }
    train_counts = Counter(c for way, c in classes.items() if c is not None and way % 5)
    assert all(
        predicted in train_counts and 0 <= confidence <= 1
        for _, _, predicted, confidence in collect_rows(table)
    )

    scores = [
        (actual == predicted, actual == train_counts.most_common(1)[0][0])
        for _, actual, predicted, _ in collect_rows(table)
        if actual
    ]
    accuracy, baseline = np.mean(scores, axis=0).tolist()
    assert 1 - accuracy <= (1 - baseline) / 2
    assert_same_rows(
        warehouse.read("road_class_accuracy"), [(len(scores), accuracy, baseline)]
    )
    assert_same_rows(
        results("learn_road_class", altered)[0].drop("actual"),
        collect_rows(table.drop("actual")),
    )


@pytest.mark.runs("learn_search_pick", also_altered=True)
def test_search_pick_model_beats_baseline_without_leakage(results, truth, altered):
    table, warehouse = results("learn_search_pick")
    nodes = sorted(int(junction) for junction in truth.map.spots if junction[0] != "j")
    node_points = Segments([(truth.map.xy[node],) * 2 for node in nodes])
    held_out = [
        r
        for r in truth.requests
        if r["picked_node_id"] and r["geom"] and r["request_id"] % 5 == 0
    ]
    candidates = {
        r["request_id"]: [
            nodes[hit[1]] for hit in sorted(node_points.within(position(r), 300))
        ]
        for r in held_out
    }
    assert {row[:2] for row in collect_rows(table)} == {
        (request, len(node_ids)) for request, node_ids in candidates.items() if node_ids
    }
    assert all(
        predicted in candidates[request]
        for request, _, _, predicted in collect_rows(table)
    )

    scores = [
        (actual == predicted, actual == candidates[request][0])
        for request, _, actual, predicted in collect_rows(table)
    ]
    accuracy, baseline = np.mean(scores, axis=0).tolist()
    assert 1 - accuracy <= 0.6 * (1 - baseline)
    assert_same_rows(
        warehouse.read("search_pick_accuracy"), [(len(scores), accuracy, baseline)]
    )
    assert_same_rows(
        results("learn_search_pick", altered)[0].drop("picked_node_id"),
        collect_rows(table.drop("picked_node_id")),
    )


@pytest.mark.runs("learn_missing_zip")
def test_zip_imputation_is_comparable_to_nearest_neighbour_baseline(results, truth):
    table, warehouse = results("learn_missing_zip")
    coords = truth.map.spots
    zip_codes = {
        junction: truth.land.labels_at(point)[1] or None
        for junction, point in coords.items()
    }
    train_ids = {
        junction
        for junction, zip_code in zip_codes.items()
        if zip_code and int(junction.lstrip("j")) % 5
    }
    assert {row[:2] for row in collect_rows(table)} == {
        row for row in zip_codes.items() if row[0] not in train_ids
    }
    assert {row[2] for row in collect_rows(table)} <= {
        zip_codes[junction] for junction in train_ids
    }

    def get_nearest_zip(junction):
        return zip_codes[
            min(train_ids, key=lambda other: math.dist(coords[junction], coords[other]))
        ]

    scores = [
        (actual == predicted, actual == get_nearest_zip(junction))
        for junction, actual, predicted in collect_rows(table)
        if actual
    ]
    accuracy, baseline = np.mean(scores, axis=0).tolist()
    assert accuracy >= baseline - 0.05
    assert_same_rows(
        warehouse.read("missing_zip_accuracy"), [(len(scores), accuracy, baseline)]
    )


@pytest.mark.runs("learn_abbreviations")
def test_learned_abbreviations_match_known_rules(results):
    """The rule table is used only to flag abbreviations as known, not to discover them."""
    table = results("learn_abbreviations")[0].filter(pc.field("kind") == "short form")
    assert {("type", "Street", "St"), ("direction", "Southwest", "SW")} <= {
        row[:3] for row in collect_rows(table)
    }
    assert pc.mean(table["is_known"]).as_py() >= 0.8


@pytest.mark.runs("learn_variant_rules")
def test_learned_variant_rules_generalize_to_held_out_ways(results):
    table, warehouse = results("learn_variant_rules")
    ((n_held_out, accuracy, baseline),) = collect_rows(
        warehouse.read("variant_rules_accuracy")
    )
    assert n_held_out > 200 and accuracy >= baseline + 0.25
    assert not pc.all(table["is_known"]).as_py()


@pytest.mark.runs("conflate_zip_surveys")
def test_survey_conflation_reduces_ring_count_and_preserves_area_per_zip(results):
    metrics_pdf = results("conflate_zip_surveys")[0].to_pandas().fillna(0)
    assert (
        metrics_pdf.n_rings.sum() < 0.8 * metrics_pdf.raw_n_rings.sum()
        and metrics_pdf.perimeter.sum() < metrics_pdf.raw_perimeter.sum()
    )
    assert (
        (metrics_pdf.area - metrics_pdf.raw_area).abs() <= 5 * metrics_pdf.raw_perimeter
    ).all()


@pytest.mark.runs("intersection_feed")
def test_intersection_feed_end_to_end(results, truth):
    assert_same_rows(results("intersection_feed")[0], truth.intersection_feed())


@pytest.mark.runs("conflate_boundaries")
def test_boundary_conflation_preserves_area_and_reduces_perimeter(results, truth):
    rows = collect_rows(results("conflate_boundaries")[0])
    for family, unconflated in (
        ("region", truth.compile_regions()),
        ("zip", truth.compile_zips()),
    ):
        area, perimeter = np.sum([row[2:4] for row in rows if row[0] == family], axis=0)
        assert area == pytest.approx(sum(row[1] for row in unconflated), rel=0.01)
        assert perimeter < sum(row[2] for row in unconflated)
        # Boundaries move by at most the 5 ft tolerance, so each label's area changes by at most 5 * perimeter.
        conflated_areas = {
            label: area for row_family, label, area, *_ in rows if row_family == family
        }
        for label, area, perimeter, *_ in unconflated:
            assert conflated_areas.get(label, 0) == pytest.approx(
                area, abs=5 * perimeter
            ), label


@pytest.mark.parametrize(
    "job",
    [pytest.param(job, marks=pytest.mark.runs(job)) for job in sorted(SQL_STATEMENTS)],
)
def test_job_matches_reference_sql(job, results, sample):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        sql_result = conn.sql(SQL_STATEMENTS[job])
        assert sql_result.columns == results(job)[0].column_names
        expected = [
            tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)
            for row in sql_result.fetchall()
        ]
    assert_same_rows(results(job)[0], expected)
