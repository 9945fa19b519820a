"""A small town with every kind of odd row. All names, searches and broken files are made up for the tests.

Nodes and polygon corners lie on lattices that are exact in binary, so lines overlap, touch and run through each
other's vertices far more often than in real data.
"""

import random
import struct
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from junctura.functions.geometry import POINT_TYPE, POLYGON_TYPE
from junctura.sources.tables import SCHEMAS
from junctura.standard_rules import standard_rules
from tests.brute_force.boundaries import LABEL_FIELDS
from tests.brute_force.shapes import project

ORIGIN = (-122.6875, 45.5)
STEP = 2.0**-12
SIDE = 12
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
# Polygons gather over the town, around a corner of four tiles and across the south edge of the service extent.
SITES = ((7641300.0, 675950.0), (7655700.0, 686100.0), (7642200.0, 358750.0))
NAMES = [
    "Southeast Alder Street",
    "SE Alder St",
    "se alder st.",
    "Alder Streat",
    "Birch Road",
    "Birch Road N.W.",
    "Burch Road",
    "North Cedar Avenue",
    "Cedar Avenue",
    "Cedars Avenue",
    "Pine Alley",
    "Unnamed",
    "Parkway",
    "Elm/Oak Way",
    "Crest",
    "South Shore",
    "Deer Crossing",
    "Otter Crossing",
    "Cañon Drive",
    "Cañon Drive",
    "Back\\slash\tRoad",
    "𠮷 Lane",
    "Ｚ Lane",
    "Long " * 49 + "Ééééé Road",
    "Northwest State Highway 9",
    "Aaa Court",
    "Aaaa Court",
    " ",
    "",
    None,
]
LABELS = {
    "ci": ["Ash", "ash", "Bay", " Bay", "Éden", "", None],
    "co": ["Ash", "Moor", "", None],
}
LABELS["zi"] = ["97001", "97002", "00012", "9", "97001 ", "", None]
_POINT = pa.struct({"x": pa.float64(), "y": pa.float64()})
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    POINT_TYPE: _POINT,
    POLYGON_TYPE: pa.list_(pa.list_(_POINT)),
    SCHEMAS["way_edits"]["tags"]: pa.list_(
        pa.struct({"k": pa.string(), "v": pa.string()})
    ),
}


def make_arrow_table(name, rows):
    kind = pa.struct(
        {column: _ARROW_TYPES[kind] for column, kind in SCHEMAS[name].items()}
    )
    return pa.Table.from_struct_array(pa.array([tuple(row) for row in rows], kind))


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def place(column, row):
    return ORIGIN[0] + column * STEP, ORIGIN[1] + row * STEP


def node_id(column, row):
    return 1 + column * SIDE + row + (column % 3 == 0) * 2**33


def encode_polygon_shapefile(field, records, deleted=()):
    """The shp and dbf bytes of (label, rings) records, written here by hand rather than by the package."""
    body = bytearray()
    for number, (_, rings) in enumerate(records, 1):
        points = [
            coordinate for ring in rings for point in ring for coordinate in point
        ]
        starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
        shape = struct.pack(
            f"<i32x{2 + len(rings)}i{len(points)}d",
            5,
            len(rings),
            len(points) // 2,
            *starts,
            *points,
        )
        body += (
            struct.pack(">2i", number, len(shape) // 2) + shape
            if rings
            else struct.pack(">3i", number, 2, 0)
        )
    shp = (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )
    kind, pad = (b"N", bytes.rjust) if field == "ZIPCODE" else (b"C", bytes.ljust)
    dbf = struct.pack("<B3xIHH20x", 3, len(records), 97, 16)
    dbf += (
        struct.pack(
            "<11sc4xB15x11sc4xB15x", b"SHEET", b"N", 3, field.encode(), kind, 12
        )
        + b"\r"
    )
    for number, (label, _) in enumerate(records, 1):
        dbf += (b"*  7" if number in deleted else b"   7") + pad(
            (label or "").encode(), 12
        )
    return shp, dbf


def random_rings(rng, site, span=12):
    def corner():
        return site[0] + 50 * rng.randrange(span), site[1] + 50 * rng.randrange(span)

    def ring():
        (x1, y1), (x2, y2) = corner(), corner()
        points = rng.choice(
            [
                [(x1, y1), (x2, y1), (x2, y2), (x1, y2)],
                [corner() for _ in range(rng.randint(1, 6))],
            ]
        )
        return points + points[:1] * rng.choice([0, 1, 1, 2])

    return [ring() for _ in range(rng.choice([1, 1, 2]))]


def _random_way_nodes(rng):
    column, row = rng.randrange(SIDE), rng.randrange(SIDE)
    nodes = []
    for _ in range(rng.randint(1, 7)):
        nodes.append(
            node_id(column, row) if rng.random() > 0.08 else rng.randrange(900, 912)
        )
        column, row = (
            min(SIDE - 1, max(0, value + rng.randint(-2, 2))) for value in (column, row)
        )
    return nodes + nodes[:1] * (rng.random() < 0.15)


def _random_tags(rng):
    chances = {
        "highway": 0.85,
        "name": 0.75,
        "alt_name": 0.12,
        "name_1": 0.08,
        "junction": 0.2,
        "bridge": 0.1,
        "Name": 0.1,
    }
    values = {
        "highway": ["residential", "service", None],
        "junction": ["roundabout", "Roundabout"],
        "bridge": ["yes", "no"],
    }
    keys = [key for key, chance in chances.items() if rng.random() < chance]
    tags = [
        (key, rng.choice(values.get(key, NAMES)))
        for key in keys + keys[1:2] * (rng.random() < 0.1)
    ]
    return tags + tags[:1] * (rng.random() < 0.2)


def _assign_sequence_ids(rng, nodes):
    return list(
        zip(
            nodes,
            sorted(
                rng.sample(range(*rng.choice([(0, 20), (-60_000, 60_000)])), len(nodes))
            ),
        )
    )


def _generate_map_tables(rng):
    lattice = [
        (node_id(column, row), place(column, row))
        for column in range(SIDE)
        for row in range(SIDE)
    ]
    odd = [
        None,
        (None, 45.5),
        (-122.0, 90.0),
        (181.0, 45.0),
        place(3, 3),
        place(3, 3),
        place(5, 8),
        place(4.1, 6),
    ]
    far = [(-123.81, 44.70), (-123.78, 44.67), (-123.83, 44.69), (-123.79, 44.65)]
    nodes = [
        (id_, 2, 7, START_TIME, geom)
        for id_, geom in [*lattice, *enumerate(odd, 900), *enumerate(far, 950)]
    ]

    ways = [(_random_way_nodes(rng), _random_tags(rng)) for _ in range(70)] + [
        ([950, 951], []),
        ([952, 953], []),
        ([], _random_tags(rng)),
    ]
    for _ in range(7):
        column, row = rng.randrange(SIDE - 2), rng.randrange(SIDE - 2)
        ring = [
            node_id(column + dx, row + dy)
            for dx, dy in ((0, 0), (2, 0), (2, 2), (1, 2), (0, 2), (0, 0))
        ]
        cuts = [
            0,
            *sorted(rng.sample(range(1, 5), rng.randint(0, 4))),
            rng.choice([4, 5, 5, 5]),
        ]
        ways += [
            (ring[a : b + 1][:: rng.choice([1, -1])], [("junction", "roundabout")])
            for a, b in zip(cuts, cuts[1:])
        ]
        if rng.random() < 0.4:
            over = [
                node_id(column + 2, row + 1),
                ring[2],
                ring[4],
                node_id(column + rng.randint(0, 1), row + 1),
            ]
            ways.append((over, [("junction", "roundabout"), ("name", "Ring Circle")]))
    ids = rng.sample(range(1, 200), len(ways))
    return {
        "nodes": nodes,
        "way_nodes": [
            (way, *member)
            for way, (members, _) in zip(ids, ways)
            for member in _assign_sequence_ids(rng, members)
        ],
        "way_tags": [(way, *tag) for way, (_, tags) in zip(ids, ways) for tag in tags],
    }


def _generate_boundary_tables(rng):
    tables = {
        "city_limits": [],
        "county_lines": [],
        "zip_areas": [],
        "boundary_files": [],
    }
    for layer, field in LABEL_FIELDS.items():
        rows = next(rows for name, rows in tables.items() if name[:2] == layer[:2])
        shapes = [
            (2913, random_rings(rng, site, 22 if site == SITES[0] else 12))
            for site in (SITES[0], *SITES)
        ]
        degrees = [
            [place(rng.uniform(-1, SIDE), rng.uniform(-1, SIDE)) for _ in range(3)]
            + [(None, 45.0)]
        ]
        for srid, geom in [
            *shapes,
            shapes[0],
            (4326, degrees),
            (2913, rng.choice([None, [], [[]]])),
        ]:
            label = rng.choice(LABELS[layer[:2]])
            labels = (
                (rng.choice([97001, 97003, 0, None]), label)
                if layer.startswith("zip")
                else (label,)
            )
            rows.append((len(rows), layer, *labels, srid, geom))
        label = "97004.9" if layer == "zip_a" else rng.choice(LABELS[layer[:2]])
        shp, dbf = encode_polygon_shapefile(
            field,
            [(label, random_rings(rng, SITES[0], 22)) for _ in range(2)] + [("", [])],
            {1},
        )
        unlabelled = encode_polygon_shapefile(
            "OTHER", [("x", random_rings(rng, SITES[0]))]
        )
        broken = rng.choice(
            [
                (None, dbf),
                (shp, None),
                (shp[:-9], dbf),
                (shp, dbf[:-3]),
                (shp, unlabelled[1]),
                unlabelled,
            ]
        )
        for files in ((shp, dbf), broken):
            tables["boundary_files"].append(
                (
                    len(tables["boundary_files"]),
                    layer,
                    START_TIME,
                    2913,
                    files[0],
                    None,
                    files[1],
                )
            )
    x, y = SITES[1]
    speck = [
        (x + 10.0, y + 10.0),
        (x + 10.5, y + 10.0),
        (x + 10.5, y + 10.5),
        (x + 10.0, y + 10.5),
    ]
    tables["city_limits"].append((999, "city_a", " A speck", 2913, [speck]))
    return tables


def _generate_edit_tables(rng):
    def versions(ids):
        keys = sorted({(rng.choice(ids), rng.randint(1, 5)) for _ in range(60)})
        kinds = ["modify", "modify", "create", "delete"]
        return [
            (
                *key,
                rng.choice(kinds),
                START_TIME + timedelta(hours=rng.randrange(9)),
                rng.randint(1, 91),
            )
            for key in keys
        ]

    def new_place(kind):
        return (
            None
            if kind == "delete" or rng.random() < 0.1
            else place(rng.randrange(SIDE), rng.randrange(SIDE))
        )

    node_ids = [
        node_id(rng.randrange(SIDE), rng.randrange(SIDE)) for _ in range(20)
    ] + [900, 910]
    node_edits = [(*edit, new_place(edit[2])) for edit in versions(node_ids)]
    way_edits = [
        (*edit, _random_tags(rng) if rng.random() > 0.1 else None)
        for edit in versions(range(1, 45))
    ]
    members = [
        (*edit[:2], *m)
        for edit in way_edits
        if rng.random() > 0.1
        for m in _assign_sequence_ids(rng, _random_way_nodes(rng))
    ]
    tables = {
        "node_edits": node_edits,
        "way_edits": way_edits,
        "way_edit_nodes": members,
    }
    return {name: rows + rng.sample(rows, 9) for name, rows in tables.items()}


def _generate_search_requests(rng):
    def typed():
        name = rng.choice(NAMES) or ""
        at = rng.randrange(len(name) + 1)
        return rng.choice(
            [
                name,
                name,
                name.lower(),
                name[:at]
                + rng.choice(["", "x", "xy"])
                + name[at + rng.randint(0, 2) :],
            ]
        )

    rows = []
    for number in range(600):
        x, y = rng.choice(SITES[:1] + SITES)
        near_node = project(
            *place(
                rng.randrange(SIDE) + rng.random() / 3,
                rng.randrange(SIDE) + rng.random() / 3,
            )
        )
        on_lattice = (x + 25 * rng.randrange(24), y + 25 * rng.randrange(24))
        odd = rng.choice(
            [None, (None, y), (0.0, 0.0), (x + 10.25, y + 10.25), (x - 400, y)]
        )
        text = rng.choice(
            [
                None,
                "no separator",
                *(typed() + joint + typed() for joint in (" & ", " AND ", "  &  ") * 4),
            ]
        )
        asked = START_TIME + timedelta(
            minutes=30 * rng.randrange(150) + rng.choice([0, 0, 0, 1])
        )
        received = asked + timedelta(minutes=rng.choice([0, 1, 60, 61, 2000]))
        hint = rng.choice([None, None, "", "ASH", "ash county"])
        picked = rng.choice([None, node_id(1, 1), node_id(2, 3)])
        geom = rng.choice([near_node, on_lattice, on_lattice, on_lattice, odd])
        rows.append(
            (
                number,
                rng.choice([None, 1, 1, 2, 3, 4]),
                asked,
                received,
                text,
                hint,
                geom,
                picked,
            )
        )
    return {"search_requests": rows + rng.sample(rows, 30)}


def build(seed):
    """The rows of all input tables, in no particular order."""
    rng = random.Random(seed)
    tables = {
        "name_rules": standard_rules(),
        **_generate_map_tables(rng),
        **_generate_boundary_tables(rng),
        **_generate_edit_tables(rng),
        **_generate_search_requests(rng),
    }
    tables["zip_surveys"] = tables["zip_areas"]
    names = [
        (way, value) for way, key, value in tables["way_tags"] if key == "name"
    ] + [(None, "No Street")]
    tables["name_variants"] = [
        (n, way, "alias", name and name.replace("Street", "Strt."))
        for n, (way, name) in enumerate(names)
    ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
