import cmath
import math
import random
import tracemalloc

import pyarrow as pa
import pytest

from junctura.cli import discover_jobs
from junctura.config import REGIONS, ZIPS
from junctura.functions.geometry import POLYGON_TYPE
from junctura.kernels.sweep import sweep
from junctura.operators import boundaries
from junctura.operators.locate import FaceIndex, label_points, split_and_label_segments
from junctura.operators.overlay import (
    dissolve,
    outline_chains,
    overlay,
    measure_shared_borders,
    with_area,
)
from junctura.sources.scratch import materialize
from tests.brute_force.shapes import Arrangement
from tests.compare import assert_same_rows, collect_rows
from tests.frames import box, frame, ring
from tests.odd_town import SITES, random_rings, write_tables

SHAPE_SCHEMA = f"id long, label string, geom {POLYGON_TYPE}"
FEATURE_SCHEMA = (
    f"layer string, feature_id long, priority int, label string, geom {POLYGON_TYPE}"
)


def smallest(covers):
    return min((label for _, label in covers), default=None)


def dissolve_and_measure(spark, rows, **options):
    """Dissolve faces by their minimum covering label and return each label's ring count, area and perimeter."""
    faces_df = overlay(frame(spark, SHAPE_SCHEMA, rows), **options).selectExpr(
        "array_min(covers.label) AS label", "*"
    )
    polygons_df = dissolve(
        faces_df.filter("label IS NOT NULL" + " AND in_window" * ("window" in options)),
        ["label"],
    )
    return boundaries.measure_polygons(polygons_df, "size(geom) AS n").select(
        "label", "n", "area", "perimeter"
    )


def test_overlapping_squares_produce_three_faces(spark):
    faces_df = overlay(
        frame(
            spark,
            SHAPE_SCHEMA,
            [(1, "a", [box(0, 0, 4, 4)]), (2, "b", [box(2, 2, 6, 6)])],
        )
    )
    covered_df = faces_df.filter("size(covers) > 0").selectExpr(
        "array_join(sort_array(covers.label), '')", "area"
    )
    assert_same_rows(covered_df, [("a", 12.0), ("ab", 4.0), ("b", 12.0)])


def test_clips_to_triangular_window(spark):
    clipped_df = dissolve_and_measure(
        spark,
        [(1, "a", [box(0, 0, 4, 4)])],
        window=((0.0, 0.0), (6.0, 0.0), (0.0, 6.0)),
    )
    assert_same_rows(clipped_df, [("a", 1, 14.0, 12 + math.sqrt(8))])


def test_dissolve_removes_shared_edges_and_preserves_holes_and_parts(spark):
    cells = {
        "pair": [(-1, 0), (0, 0)],
        "frame": [(x + 10, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)],
        "corner to corner": [(20, 0), (21, 1)],
        "hole at the rim": [
            (x + 30, y)
            for x in range(3)
            for y in range(3)
            if (x, y) not in ((1, 1), (2, 2))
        ],
    }
    rows = [
        (100 * x + y, label, [box(x, y, x + 1, y + 1)])
        for label, squares in cells.items()
        for x, y in squares
    ]
    expected = [
        ("pair", 1, 2.0, 6.0),
        ("frame", 2, 8.0, 16.0),
        ("corner to corner", 2, 2.0, 8.0),
    ]
    assert_same_rows(
        dissolve_and_measure(spark, rows),
        [*expected, ("hole at the rim", 2, 7.0, 16.0)],
    )


def test_parts_and_holes_are_counted_per_layer_and_label(spark, tmp_path):
    cities = [
        (1, "city_a", "Ash", 2913, [box(0, 0, 9, 9), box(1, 1, 2, 2), box(4, 4, 5, 5)]),
        (2, "city_a", "Ash", 2913, [box(3, 3, 12, 6), box(50, 50, 60, 60)]),
        (3, "city_b", "Ash", 2913, [box(0, 0, 9, 9)[:4]]),
        (4, "city_b", None, 2913, None),
    ]
    input_dir = write_tables(
        tmp_path, {"city_limits": cities, "county_lines": [], "zip_areas": []}
    )
    assert_same_rows(
        discover_jobs()["dissolve"](spark, input_dir),
        [("city_a", "Ash", 2, 1), ("city_b", "Ash", 1, 0)],
    )


def test_area_follows_the_even_odd_rule(spark):
    shapes = {
        "bow tie": ([ring((0, 0), (4, 4), (4, 0), (0, 4))], 8.0),
        "flat": ([ring((0, 0), (3, 3), (1, 1))], 0.0),
        "doubled": ([box(0, 0, 2, 2), box(0, 0, 2, 2)[::-1]], 0.0),
        "empty": ([], 0.0),
        "many tiles": (
            [box(-1e5, -1e5, 1e5, 1e5), box(0, 0, 26400, 26400)],
            4e10 - 26400**2,
        ),
    }
    areas_df = with_area(
        frame(
            spark,
            SHAPE_SCHEMA,
            [(1, name, rings) for name, (rings, _) in shapes.items()],
        ),
        ["label"],
    )
    assert_same_rows(
        areas_df.select("label", "area"),
        [(name, area) for name, (_, area) in shapes.items()],
    )


def test_point_labels_on_boundaries_in_holes_and_in_overlaps(spark):
    layer = [
        ("square", [box(0, 0, 10, 10), box(4, 4, 6, 6)]),
        ("triangle", [ring((100, 0), (110, 0), (100, 10))]),
        (None, [box(200, 0, 210, 10)]),
        ("b", [box(300, 0, 310, 10)]),
        ("a", [box(300, 0, 310, 10)]),
    ]
    expected = {
        (2, 2): "square",
        (2, 4): "square",
        (102, 2): "triangle",
        (205, 5): "",
        (305, 5): "a",
    }
    unlabelled = [
        (5, 5),
        (0, 5),
        (5, 0),
        (0, 0),
        (4, 5),
        (4, 4),
        (11, 5),
        (105, 5),
        (108, 8),
        (None, 1),
        (math.inf, 1),
    ]
    points = [*expected, *unlabelled, (2, 2), (1e300, -1e300)]
    faces_df = boundaries.overlay_finished_layers(
        {REGIONS: frame(spark, f"reg_name string, geom {POLYGON_TYPE}", layer)}
    )
    points_df = frame(spark, "x double, y double", points)
    index = FaceIndex.of(faces_df, ["region"])
    for result_df in (
        label_points(points_df, [index.cover()]),
        boundaries.label_by_finished_polygons(points_df, faces_df, [REGIONS]),
    ):
        labelled = collect_rows(result_df)
        assert len(labelled) == len(points)
        assert {
            (x, y): label for x, y, label in labelled if label is not None
        } == expected


def test_segment_labels_along_boundaries_and_shared_edges(spark):
    squares = [
        (1, "a", [box(0, 0, 10, 10)]),
        (2, "a", [box(10, 0, 20, 10)]),
        (3, "b", [box(20, 0, 30, 10)]),
    ]
    faces_df = overlay(frame(spark, SHAPE_SCHEMA, squares)).selectExpr(
        "array_min(covers.label) AS label", "*"
    )
    lines = {
        "through": (-5, 5, 60000, 5),
        "seam": (10, -1, 10, 12),
        "border": (20, 2, 20, 9),
        "rim": (-1, 0, 31, 0),
    }
    rows = [(name, *endpoints) for name, endpoints in lines.items()]
    segments_df = frame(
        spark, "id string, x1 double, y1 double, x2 double, y2 double", rows
    )
    subsegments_df = split_and_label_segments(
        segments_df, ["id"], [FaceIndex.of(faces_df, ["label"])]
    )
    totals_df = subsegments_df.groupBy("id", "label").sum("length_ft")
    expected = [
        ("through", "a", 20.0),
        ("through", "b", 10.0),
        ("through", None, 59975.0),
        ("seam", "a", 10.0),
    ]
    assert_same_rows(
        totals_df,
        [*expected, ("seam", None, 3.0), ("border", None, 7.0), ("rim", None, 32.0)],
    )


def make_rotated_squares(n_squares):
    """Return concentric squares rotated in equal steps, with the areas of their intersection and union."""
    angles = [math.pi / 2 * (n + 0.3) / n_squares for n in range(n_squares)]
    corners = [
        [9000 + 9000j + cmath.rect(700, angle + k * math.pi / 2) for k in range(4)]
        for angle in angles
    ]
    inradius = 700 / math.sqrt(2)
    half_step = math.pi / (4 * n_squares)
    intersection_area = 4 * n_squares * inradius**2 * math.tan(half_step)
    union_area = 4 * n_squares * inradius**2 * (1 - math.tan(math.pi / 4 - half_step))
    return (
        [ring(*((z.real, z.imag) for z in square)) for square in corners],
        intersection_area,
        union_area,
    )


def test_subdivides_tile_with_few_vertices_and_many_intersections(spark):
    squares, intersection_area, union_area = make_rotated_squares(200)
    faces_df = overlay(
        frame(
            spark,
            f"id int, geom {POLYGON_TYPE}",
            [(n, [square]) for n, square in enumerate(squares)],
        )
    )
    area_exprs = [
        f"sum(area * {weight})"
        for weight in (
            "int(size(covers) = 200)",
            "int(size(covers) > 0)",
            "size(covers)",
        )
    ]
    *areas, min_tile_size = faces_df.selectExpr(*area_exprs, "min(tile_size)").first()
    assert areas == pytest.approx(
        [intersection_area, union_area, 200 * 2 * 700**2], rel=1e-9
    )
    assert min_tile_size < 1400


def test_sweep_of_unsplittable_tile_uses_bounded_memory():
    squares, intersection_area, union_area = make_rotated_squares(50)
    tile = {"part": 0, "tile_size": 26400.0, "tile_x": 0, "tile_y": 0}
    shape_hashes = random.Random(1).sample(range(2**60), len(squares))
    edges = [
        tile
        | dict(
            zip(("x1", "y1", "x2", "y2"), min(p, q) + max(p, q)),
            shape=n,
            mark=shape_hashes[n],
        )
        for n, square in enumerate(squares)
        for p, q in zip(square, square[1:])
    ]
    tracemalloc.start()
    faces = pa.Table.from_batches(
        list(sweep((), 26400.0, 50_000, None, [pa.RecordBatch.from_pylist(edges)]))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    depths = [
        (len(covers), area)
        for covers, area in collect_rows(faces.select(["covers", "area"]))
    ]
    areas = [
        sum(area for depth, area in depths if depth >= min_depth)
        for min_depth in (50, 1)
    ]
    assert areas == pytest.approx([intersection_area, union_area])
    assert peak_bytes < 20 * 2**20


@pytest.mark.parametrize(
    ("seed", "limit"),
    [
        (1, {"vertices_per_tile": 12}),
        (2, {"vertices_per_tile": 12}),
        (3, {"max_stacked": 500}),
    ],
)
def test_results_are_independent_of_tile_subdivision(spark, seed, limit):
    rng, origin = random.Random(seed), SITES[1]
    shapes = {
        (shape_id, rng.choice("abcd")): [r + r[:1] for r in random_rings(rng, origin)]
        for shape_id in range(25)
    }
    polygons_df = frame(
        spark, SHAPE_SCHEMA, [(*key, rings) for key, rings in shapes.items()]
    )
    faces_df = overlay(polygons_df, tile_ft=800.0, **limit).selectExpr(
        "array_min(covers.label) AS label", "*"
    )
    index = FaceIndex.of(faces_df, ["label"])
    assert len(index.tile_sizes) > 1

    reference = Arrangement(shapes)
    covered_df = index.faces.filter("label IS NOT NULL")
    measures = reference.measure(lambda covers: {smallest(covers)} - {None}).items()
    assert_same_rows(
        boundaries.measure_polygons(dissolve(covered_df, ["label"])),
        [(k, m.area, m.perimeter, *m.bounds) for k, m in measures],
    )
    borders_df = measure_shared_borders(covered_df, "label", tile_ft=800.0).filter(
        "length > 0.001"
    )
    assert_same_rows(
        borders_df,
        [(*labels, length) for labels, length in reference.borders(smallest).items()],
    )
    points = [
        (origin[0] + 25 * i, origin[1] + 25 * j) for i in range(24) for j in range(24)
    ]
    labelled_df = label_points(
        frame(spark, "x double, y double", points), [index.cover()]
    )
    assert_same_rows(
        labelled_df, [(*point, reference.label_at(point, smallest)) for point in points]
    )


def test_rotation_preserves_area_and_perimeter(spark):
    """Rotation adds floating-point error to coincident and vertical edges, which must not create slivers."""
    rng = random.Random(4)
    pivot = complex(7656000, 686400)
    angles = [math.pi / 2, math.pi, 1e-11, 1e-8, 1e-5, 0.01, 1.0, math.atan(2)]
    rows, expected = [], []
    for case in range(25):
        shapes = {
            shape_id: [r + r[:1] for r in random_rings(rng, (-200.0, -200.0), span=9)]
            for shape_id in range(6)
        }
        measures = (
            Arrangement(shapes)
            .measure(lambda covers: [min(covers) % 3] if covers else [])
            .items()
        )
        for angle in angles:
            name, rotation = f"{case} by {angle}", cmath.rect(1, angle)
            expected += [
                (name, label, measure.area, measure.perimeter)
                for label, measure in measures
            ]
            for shape_id, rings in shapes.items():
                rotated = [
                    [pivot + complex(*point) * rotation for point in vertices]
                    for vertices in rings
                ]
                rows.append(
                    (
                        shape_id,
                        name,
                        [[(z.real, z.imag) for z in vertices] for vertices in rotated],
                    )
                )
    faces_df = overlay(frame(spark, SHAPE_SCHEMA, rows), apart=["label"]).filter(
        "size(covers) > 0"
    )
    labelled_df = faces_df.selectExpr(
        "covers[0].label AS name", "array_min(covers.id) % 3 AS label", "pieces"
    )
    actual_df = boundaries.measure_polygons(
        dissolve(labelled_df, ["name", "label"])
    ).filter("area > 0.001")
    assert_same_rows(actual_df.select("name", "label", "area", "perimeter"), expected)


def test_label_with_many_parts_and_holes_dissolves_to_one_row(spark):
    rng = random.Random(6)
    islands = [
        box(x, y, x + 30, y + 30)
        for x in range(1000, 1500, 50)
        for y in range(0, 500, 50)
    ]
    shapes = {
        (n, rng.choice("ab")): [r + r[:1] for r in random_rings(rng, (0.0, 0.0))]
        for n in range(12)
    }
    shapes |= {
        (20, "a"): islands,
        (21, "county"): [box(-100, -100, 2000, 700)],
        (22, "small"): [box(-900, 0, -800, 9)],
    }
    shapes[23, "hole and island"] = [
        box(0, 900, 300, 1200),
        box(50, 950, 60, 960),
        box(1000, 950, 1010, 960),
    ]
    faces_df = overlay(
        frame(spark, SHAPE_SCHEMA, [(*key, rings) for key, rings in shapes.items()])
    ).filter("size(covers) > 0")
    region_faces_df = faces_df.selectExpr(
        "array_min(covers.label) AS reg_name", "pieces"
    )
    layer_df = materialize(
        boundaries.filter_by_min_area(dissolve(region_faces_df, ["reg_name"]))
    )
    row_counts = dict(collect_rows(layer_df.groupBy("reg_name").count()))
    assert row_counts == {label: 1 for _, label in shapes}

    reference = Arrangement(shapes)
    measures = reference.measure(lambda covers: {smallest(covers)} - {None}).items()
    assert_same_rows(
        boundaries.measure_polygons(layer_df),
        [(label, m.area, m.perimeter, *m.bounds) for label, m in measures],
    )
    points = [(25.0 * i, 25.0 * j) for i in range(64) for j in range(24)]
    index = FaceIndex.of(
        boundaries.overlay_finished_layers({REGIONS: layer_df}), ["region"]
    )
    labelled_df = label_points(
        frame(spark, "x double, y double", points), [index.cover()]
    )
    assert_same_rows(
        labelled_df, [(*point, reference.label_at(point, smallest)) for point in points]
    )


def test_tiled_and_untiled_tracing_match_for_large_boundaries(spark, monkeypatch):
    rng, chain_stats = random.Random(8), []
    exterior = [
        26000 + cmath.rect(9000 + 400 * rng.random(), n * math.pi / 1000)
        for n in range(2000)
    ]
    holes = [
        box(x, y, x + 30, y + 30)
        for x in range(26200, 26700, 50)
        for y in range(-250, 250, 50)
    ]
    rows = [
        (
            n,
            rng.choice("ab"),
            [r + r[:1] for r in random_rings(rng, (100.0 * n, -300.0))],
        )
        for n in range(40)
    ]
    rows += [
        (50, "island", [ring(*((z.real, z.imag) for z in exterior)), *holes]),
        (51, "small", [box(-900, 0, -800, 9)]),
    ]
    faces_df = (
        overlay(frame(spark, SHAPE_SCHEMA, rows))
        .selectExpr("array_min(covers.label) AS label", "pieces")
        .dropna()
    )

    def spy_outline_chains(*args):
        chains_df = outline_chains(*args)
        chain_stats.extend(
            collect_rows(chains_df.selectExpr("label", "entry IS NULL", "size(points)"))
        )
        return chains_df

    def dissolve_and_summarize(**options):
        vertex_hash_expr = "xxhash64(sort_array(array_distinct(transform(flatten(geom), p -> round(p.x + 1e3 * p.y, 2)))))"
        return boundaries.measure_polygons(
            dissolve(faces_df, ["label"], **options), "size(geom)", vertex_hash_expr
        )

    monkeypatch.setattr("junctura.operators.overlay.outline_chains", spy_outline_chains)
    assert_same_rows(
        dissolve_and_summarize(corners_per_task=60),
        collect_rows(dissolve_and_summarize()),
    )
    labels, closed_flags, sizes = zip(*chain_stats)
    assert (
        set(labels) == {"a", "b", "island"}
        and 50 < sum(closed_flags) < len(sizes) - 50
        and max(sizes) < 200
    )


def test_clipping_is_idempotent(spark):
    rng = random.Random(5)
    polygons_df = frame(
        spark,
        SHAPE_SCHEMA,
        [(n, "", [r + r[:1] for r in random_rings(rng, SITES[2])]) for n in range(40)],
    )

    def clip(df):
        return materialize(
            boundaries.filter_by_min_area(
                dissolve(
                    boundaries.clip_features(df, ["id"]).filter("in_window"), ["id"]
                )
            )
        )

    clipped_df = clip(polygons_df)
    assert_same_rows(
        boundaries.measure_polygons(clip(clipped_df)),
        collect_rows(boundaries.measure_polygons(clipped_df)),
    )


def test_numeric_and_missing_label_columns(spark):
    rows = [
        ("zip_a", 1, 97201.9, 2913, []),
        ("zip_a", 2, 0.0, 2913, []),
        ("zip_b", 3, 1.0, 2913, []),
        ("odd", 4, 1.0, 0, []),
    ]
    source_df = frame(
        spark,
        f"layer string, feature_id long, zipcode double, srid int, geom {POLYGON_TYPE}",
        rows,
    )
    labels_df = boundaries.union_source_layers({"zip_areas": source_df}, [ZIPS]).select(
        "feature_id", "label"
    )
    assert_same_rows(labels_df, [(1, "97201"), (2, "0"), (3, "")])
