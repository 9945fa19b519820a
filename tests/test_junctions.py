import random
from itertools import permutations

import pytest

from junctura.config import SERVICE_EXTENT
from junctura.functions.projection import STATE_PLANE, LambertConic
from junctura.operators import lines
from junctura.operators.junctions import cross_streets, sorted_pairs
from junctura.operators.roundabouts import roundabout_chains
from junctura.sources.tables import Inputs
from tests.brute_force.shapes import project
from tests.brute_force.streets import group_by_key, consecutive_pairs
from tests.compare import collect_rows
from tests.frames import frame, street_map
from tests.odd_town import place

SEGMENT_SCHEMA = (
    "way_id long, sequence_id int, x1 double, y1 double, x2 double, y2 double"
)
CENTRE = (2, 2)
WEST = [(0, 2), CENTRE]
EAST = [CENTRE, (4, 2)]
NORTH = [CENTRE, (2, 4)]
RING = [(1, 2), (2, 1), (3, 2), (2, 3), (1, 2)]
WEST_ARM = [(0, 2), (1, 2)]
EAST_ARM = [(3, 2), (4, 2)]
NORTH_ARM = [(2, 3), (2, 4)]
SOUTH_ARM = [(2, 1), (2, 0)]
ROUNDABOUT_TAGS = {"junction": "roundabout"}
RAILWAY_TAGS = {"railway": "rail", "name": "t"}


def road_tags(name, **extra_tags):
    return {"highway": "residential", "name": name, **extra_tags}


def ordered_pairs(names):
    return {"".join(pair) for pair in permutations(names, 2)}


CASES = {
    "crossing": (
        [(WEST, road_tags("x")), (NORTH, road_tags("y"))],
        ordered_pairs("xy"),
    ),
    "split street": ([(WEST, road_tags("x")), (EAST, road_tags("x"))], set()),
    "split at a crossing": (
        [(WEST, road_tags("x")), (EAST, road_tags("x")), (NORTH, road_tags("y"))],
        ordered_pairs("xy"),
    ),
    "three streets": (
        [(WEST, road_tags("x")), (EAST, road_tags("y")), (NORTH, road_tags("z"))],
        ordered_pairs("xyz"),
    ),
    "alias": (
        [(WEST, road_tags("x", alt_name="z")), (NORTH, road_tags("y"))],
        {"xy", "zy", "yx", "yz"},
    ),
    "alias ends": (
        [(WEST, road_tags("x", alt_name="z")), (EAST, road_tags("x"))],
        {"zx"},
    ),
    "null alias": (
        [(WEST, road_tags("x", name_1=None)), (NORTH, road_tags("y"))],
        {"xy"},
    ),
    "only an alias": (
        [(WEST, road_tags("x")), (NORTH, {"highway": "service", "alt_name": "y"})],
        set(),
    ),
    "level crossing": ([(WEST, road_tags("x")), (NORTH, RAILWAY_TAGS)], set()),
    "rail at a junction": (
        [(WEST, road_tags("x")), (EAST, road_tags("y")), (NORTH, RAILWAY_TAGS)],
        ordered_pairs("xyt"),
    ),
    "rail at the seam of a loop": (
        [(RING, road_tags("x")), (WEST_ARM, RAILWAY_TAGS)],
        ordered_pairs("xt"),
    ),
    "overpass": (
        [([(0, 2), (4, 2)], road_tags("x")), ([(2, 0), (2, 4)], road_tags("y"))],
        set(),
    ),
    "roundabout": (
        [
            (RING, ROUNDABOUT_TAGS),
            (WEST_ARM, road_tags("x")),
            (NORTH_ARM, road_tags("y")),
        ],
        ordered_pairs("xy"),
    ),
    "split and reversed roundabout": (
        [
            (RING[:3], ROUNDABOUT_TAGS),
            (RING[:1:-1], ROUNDABOUT_TAGS),
            (WEST_ARM, road_tags("x")),
            (NORTH_ARM, road_tags("y")),
        ],
        ordered_pairs("xy"),
    ),
    "through street": (
        [
            (RING, ROUNDABOUT_TAGS),
            (WEST_ARM, road_tags("x")),
            (EAST_ARM, road_tags("x")),
        ],
        set(),
    ),
    "partly named ring": (
        [
            (RING[:3], road_tags("c", **ROUNDABOUT_TAGS)),
            (RING[2:], ROUNDABOUT_TAGS),
            (SOUTH_ARM, road_tags("x")),
            (NORTH_ARM, road_tags("y")),
        ],
        ordered_pairs("cx"),
    ),
    "ring under a named piece": (
        [
            (RING, ROUNDABOUT_TAGS),
            (RING[1:3], {"name": "c", **ROUNDABOUT_TAGS}),
            (WEST_ARM, road_tags("x")),
            (NORTH_ARM, road_tags("y")),
        ],
        set(),
    ),
    "open arc": (
        [
            (RING[:3], ROUNDABOUT_TAGS),
            (WEST_ARM, road_tags("x")),
            (EAST_ARM, road_tags("y")),
        ],
        set(),
    ),
}


@pytest.fixture(scope="module")
def pairs(spark):
    """Return cross-street pairs by case. Cases sit side by side on one map, with street names prefixed by case."""
    ways = {}
    for case_index, (case, (case_ways, _)) in enumerate(CASES.items()):
        for points, tags in case_ways:
            prefixed_tags = {
                key: value and f"{case}:{value}" if "name" in key else value
                for key, value in tags.items()
            }
            ways[len(ways) + 1] = (
                [(column + 6 * case_index, row) for column, row in points],
                prefixed_tags,
            )
    return group_by_key(
        (row[1].split(":")[0], row)
        for row in collect_rows(cross_streets(street_map(spark, ways)))
    )


@pytest.mark.parametrize("case", CASES)
def test_cross_street_pairs(pairs, case):
    assert sorted(
        first[-1] + second[-1] for _, first, second, _, _ in pairs.get(case, [])
    ) == sorted(CASES[case][1])


@pytest.mark.parametrize("case", ["roundabout", "split and reversed roundabout"])
def test_roundabout_pairs_are_located_at_centroid(pairs, case):
    for junction_id, _, _, *position in pairs[case]:
        assert junction_id.startswith("j")
        assert position == pytest.approx(
            project(*place(2 + 6 * list(CASES).index(case), 2)), abs=1e-5
        )


def test_limit_keeps_the_first_pairs(spark):
    rows = [("9", "a", "b"), ("10", "a", "b"), ("1", "B", "a"), ("1", "b", "a")]
    unsorted_df = frame(spark, "xstr_id string, street_1 string, street_2 string", rows)
    assert collect_rows(sorted_pairs(unsorted_df, limit=2)) == [
        ("1", "B", "a"),
        ("10", "a", "b"),
    ]


def test_projection_control_points(spark):
    points_df = frame(
        spark,
        "lon double, lat double",
        [(-120.5, 43 + 2 / 3), (-122.68, 45.52), (0, 90), (float("nan"), 0)],
    )
    origin, centre, *invalid_points = collect_rows(
        STATE_PLANE.project(points_df).select("x", "y")
    )
    assert (*origin, *centre) == pytest.approx(
        (8202099.74, 0, 7643409.38, 683217.12), abs=0.01
    )
    assert invalid_points == [(None, None)] * 2
    assert SERVICE_EXTENT[0] + SERVICE_EXTENT[2] == pytest.approx(
        (7313254.34, 367807.33, 7976610.99, 799428.65), abs=0.01
    )


def test_projection_reproduces_the_textbook_example():
    clarke_1866 = LambertConic(
        33.0,
        45.0,
        23.0,
        -96.0,
        semi_major_axis=6378206.4,
        inverse_flattening=294.978698214,
    )
    assert clarke_1866.point(-75, 35) == pytest.approx((1894410.9, 1564649.5), abs=0.1)


def test_centroid_is_weighted_by_length(spark):
    segments_df = frame(spark, SEGMENT_SCHEMA, [(1, 1, 0, 0, 4, 0), (1, 2, 4, 0, 4, 2)])
    assert collect_rows(lines.measure_lines(segments_df, "way_id"))[0][
        2:
    ] == pytest.approx((8 / 3, 1 / 3))


def test_three_lines_sharing_an_endpoint_are_not_merged(spark):
    segments_df = frame(
        spark, SEGMENT_SCHEMA, [(way_id, 1, 0, 0, way_id, 1) for way_id in (1, 2, 3)]
    )
    assert sorted(collect_rows(lines.merge_lines(segments_df).select("line_id"))) == [
        (1,),
        (2,),
        (3,),
    ]


def test_chains_are_stored_in_traversal_order(spark, town):
    rng = random.Random(3)
    vertices = [(i / 100, (i / 100) ** 2) for i in range(70)]
    ring_segments = zip(
        rng.sample(range(1000, 2000), 70), consecutive_pairs(vertices + vertices[:1])
    )
    long_ring_df = lines.merge_lines(
        frame(
            spark,
            SEGMENT_SCHEMA,
            [
                (way_id, 1, *sum(endpoints[:: rng.choice([1, -1])], ()))
                for way_id, endpoints in ring_segments
            ],
        )
    )
    chains_df = roundabout_chains(Inputs(spark, town).street_map()).unionByName(
        long_ring_df
    )

    ordered_rows = sorted(collect_rows(lines.order_chains(chains_df)))
    assert len({row[:3] for row in ordered_rows}) == chains_df.count()
    assert max(row[1] for row in ordered_rows) == 70
    for segments in group_by_key((row[0], row[-4:]) for row in ordered_rows).values():
        assert all(
            previous[2:] == current[:2]
            for previous, current in consecutive_pairs(segments)
        )
