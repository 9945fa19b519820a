"""Expected rows for each job that has an exact result. Each result method is named after its job."""

import heapq
import math
import re
from collections import Counter
from datetime import timedelta
from functools import cache, cached_property
from itertools import combinations, groupby

import pyarrow.parquet as pq

from tests.brute_force import boundaries as layers
from tests.brute_force.boundaries import (
    EXTENT,
    REGION_LAYERS,
    ZIP_LAYERS,
    Boundaries,
    get_layer_label,
    drop_slivers,
    resolve_label,
)
from tests.brute_force.names import (
    ReferenceNameParser,
    edit_distance,
    is_within_edit_distance,
)
from tests.brute_force.shapes import (
    Arrangement,
    Segments,
    segments_cross,
    is_on_segment,
    project,
)
from tests.brute_force.streets import (
    NAME_KEYS,
    ReferenceStreetMap,
    connected_components,
    group_by_key,
    least,
    length_and_centroid,
    consecutive_pairs,
)

BOUNDARY_TABLES = ("city_limits", "county_lines", "zip_areas")


def position(row):
    return (row["geom"]["x"], row["geom"]["y"]) if row["geom"] else (None, None)


def bounds(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def hour(request):
    return request["requested_at"].replace(minute=0, second=0, microsecond=0)


def pick_nearest_hit(hits):
    """Return the nearest (distance, index, point) hit, breaking ties by lowest index, or None if there are no hits."""
    return min(
        (hit for hit in hits if hit[0] <= min(hits)[0] + 1e-6),
        key=lambda hit: hit[1],
        default=None,
    )


class ReferenceTables:
    """Input tables loaded from a folder, plus intermediate data shared by the expected results."""

    def __init__(self, folder):
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def map(self):
        return ReferenceStreetMap(*map(self.table, ("nodes", "way_nodes", "way_tags")))

    @cached_property
    def names(self):
        return ReferenceNameParser(self.table("name_rules"))

    @cached_property
    def entries(self):
        return {raw: self.names.entry(raw) for raw in self.map.carriers}

    @cached_property
    def features(self):
        return {
            layers.row_to_feature(row): row
            for table in BOUNDARY_TABLES
            for row in self.table(table)
        }

    @cached_property
    def land(self):
        rows = self.features.items()
        return Boundaries(
            {
                f: layers.project_and_close_rings(
                    layers.parse_rings(row["geom"]), row["srid"]
                )
                for f, row in rows
            }
        )

    @cached_property
    def delivered(self):
        """Map each feature in the delivered shapefiles to its raw and projected rings."""
        return {
            layers.Feature(
                row["layer"],
                (row["file_id"], record_no),
                fields.get(layers.LABEL_FIELDS[row["layer"]], ""),
            ): (
                rings,
                layers.project_and_close_rings(rings, row["srid"]),
            )
            for row in self.table("boundary_files")
            for record_no, fields, rings in layers.parse_shapefile_records(
                row["shp"], row["dbf"]
            )
            or []
        }

    @cached_property
    def requests(self):
        return list(
            {row["request_id"]: row for row in self.table("search_requests")}.values()
        )

    def versions(self, table, key):
        distinct = {(row[key], row["version_no"]): row for row in self.table(table)}
        return group_by_key(
            (element, row) for (element, _), row in sorted(distinct.items())
        )

    @cached_property
    def edited_nodes(self):
        nodes = {id_: {**node, "edited": False} for id_, node in self.map.nodes.items()}
        for id_, (*_, edit) in self.versions("node_edits", "node_id").items():
            if id_ not in nodes or nodes[id_]["version_no"] < edit["version_no"]:
                nodes[id_] = {**edit, "id": id_, "edited": True}
        return [node for node in nodes.values() if node.get("edit_kind") != "delete"]

    @cached_property
    def edited_ways(self):
        latest_edits = {
            way: edits[-1]
            for way, edits in self.versions("way_edits", "way_id").items()
        }
        upserts = {
            (way, edit["version_no"]): edit
            for way, edit in latest_edits.items()
            if edit["edit_kind"] != "delete"
        }
        members = {
            tuple(r.values()): r
            for r in self.table("way_edit_nodes")
            if (r["way_id"], r["version_no"]) in upserts
        }
        tags = [
            {"way_id": way, **tag}
            for (way, _), edit in upserts.items()
            for tag in edit["tags"] or []
        ]
        unchanged_members, unchanged_tags = (
            [r for r in self.table(t) if r["way_id"] not in latest_edits]
            for t in ("way_nodes", "way_tags")
        )
        return unchanged_members + list(members.values()), unchanged_tags + tags

    @cached_property
    def edited_map(self):
        return ReferenceStreetMap(self.edited_nodes, *self.edited_ways)

    def rich_pairs(self):
        """Return the junction, both raw names, both parsed names and the position of each street pair."""
        return [
            (*key, self.names.entry(key[1]), self.names.entry(key[2]), point)
            for key, point in self.map.pairs.items()
        ]

    @cached_property
    def enlarged_land(self):
        return Boundaries(
            self.land.shapes
            | {feature: rings for feature, (_, rings) in self.delivered.items()}
        )

    def export(self, street_map, boundaries=None):
        rows, boundaries = {}, boundaries or self.land
        for serial_id, (key, point) in enumerate(street_map.pairs.items(), 1):
            (region, zip_code), first, second = boundaries.labels_at(point), *(
                self.names.entry(name)[:4] for name in key[1:]
            )
            rows[key] = (
                *point,
                *first,
                region,
                *second,
                region,
                zip_code,
                *(c and round(c) for c in point),
                serial_id,
            )
        return rows


class MapResults(ReferenceTables):
    def tag_filter(self):
        m = self.map
        return [
            (
                way,
                way in m.highways,
                way in m.named,
                "roundabout" in m.values(way, "junction"),
            )
            + (
                least(m.values(way, "name")),
                least(m.values(way, "highway")),
                len(m.names(way) - {None}),
            )
            for way in m.tags
        ]

    def named_highway_members(self):
        return [
            tuple(row.values())
            for row in self.table("way_nodes")
            if row["way_id"] in self.map.named_highways
        ]

    def shared_nodes(self):
        return [
            (node, len(ways), len(set(ways))) for node, ways in self.map.shared.items()
        ]

    def reproject(self):
        return [(node, *self.map.xy.get(node, (None, None))) for node in self.map.nodes]

    def way_lines(self):
        return [
            (way, len(s) + 1, s[0][0] == s[-1][1], *length_and_centroid(s))
            for way, s in self.map.lines.items()
        ]

    def line_centroid(self):
        return [
            (way, lon, lat, *project(lon, lat))
            for way, *_, lon, lat in self.way_lines()
        ]

    def line_merge(self):
        m = self.map
        return [
            (
                c,
                len(m.chains[c]),
                not m.open_ends(c),
                *length_and_centroid(m.chain_segments(c)),
            )
            for c in m.chains
        ]

    def unnamed_roundabouts(self):
        return [row for row in self.line_merge() if row[0] not in self.map.named_chains]

    def roundabout_ids(self):
        return [
            (line, f"j{line}", lon, lat) for line, *_, lon, lat in self.line_merge()
        ]

    def roundabout_way_sets(self):
        return [(line, way) for line in self.map.chains for way in self.map.arms(line)]

    def nodes_on_line(self):
        m = self.map
        vertices = {
            line: {end for segment in m.chain_segments(line) for end in segment}
            for line in m.chains
        }
        return [
            (
                line,
                node,
                m.place[node] in vertices[line],
                len(m.named.intersection(m.ways_at.get(node, ()))),
            )
            for line, nodes in m.on_chain.items()
            for node in nodes
        ]

    def roundabout_arms(self):
        junctions = self.map.junctions.items()
        return [
            (j, way, len(ways), *project(*point))
            for j, (point, ways) in junctions
            if j[0] == "j"
            for way in ways
        ]

    def junction_union(self):
        m = self.map
        positions = {
            j: point if j[0] == "j" else position(m.nodes[int(j)])
            for j, (point, _) in m.junctions.items()
        }
        return [
            (j, w, name, *positions[j])
            for j, (_, ways) in m.junctions.items()
            for w in ways
            for name in m.names(w)
        ]

    def junction_names(self):
        return [row for row in self.junction_union() if row[0][0] != "j"]

    def roundabout_names(self):
        return [row for row in self.junction_union() if row[0][0] == "j"]

    def distinct_points(self):
        return list({(junction, *rest) for junction, _, *rest in self.junction_union()})

    def cross_streets(self):
        return [(*key, *point) for key, point in self.map.pairs.items()]

    street_pairs = sorted_pairs = cross_streets

    def serial_ids(self):
        return [(serial_id, *key) for serial_id, key in enumerate(self.map.pairs, 1)]

    def spatial_cluster(self):
        def get_grid_cell(x, y):
            if x is None:
                return None, None, None
            x_bits, y_bits = (
                format(math.floor(c / 1000) % 2**24, "024b") for c in (x, y)
            )
            return (
                math.floor(x / 1000),
                math.floor(y / 1000),
                int("".join(a + b for a, b in zip(y_bits, x_bits)), 2),
            )

        cells = group_by_key(
            (get_grid_cell(*point), key[0]) for key, point in self.map.pairs.items()
        )
        return [
            (*key, len(junctions), len(set(junctions)))
            for key, junctions in cells.items()
        ]

    def osm_scan(self):
        m = self.map
        rows = [("unlocated_node", node, 1) for node in m.nodes.keys() - m.place.keys()]
        rows += [
            ("missing_node", node, len(ways))
            for node, ways in m.ways_at.items()
            if node not in m.nodes
        ]
        for way in m.members.keys() | m.tags.keys():
            members, tags = m.members.get(way, []), m.tags.get(way, [])
            issue_counts = {
                "short_way": int(len(members) == 1),
                "untagged_way": 0 if tags else len(members),
                "empty_way": 0 if members else len(tags),
                "repeated_tag": len(tags) - len(set(tags)),
                "conflicting_tag": sum(
                    len(values) > 1 for values in group_by_key(set(tags)).values()
                ),
                "null_value": sum(value is None for _, value in tags),
            }
            rows += [(issue, way, n) for issue, n in issue_counts.items() if n]
        return rows

    def way_contents(self):
        m, rows = self.map, []
        for way in m.members.keys() | m.tags.keys():
            points, values = [m.place[node] for node in m.located(way)], [
                v for _, v in m.tags.get(way, [])
            ]
            west, *_, north = bounds(points) if points else (None, None)
            char_count = sum(len(value or "") for value in values)
            rows.append(
                (
                    way,
                    len(m.members.get(way, [])),
                    len(points),
                    west,
                    north,
                    len(values),
                    values.count(None),
                    char_count,
                )
            )
        return rows

    def extent_extract(self):
        m = self.map
        corners = [
            (-123.8, 44.68),
            (-121.5, 44.68),
            (-121.5, 45.8),
            (-123.8, 45.8),
            (-123.8, 44.68),
        ]
        nodes_in_extent = {
            node
            for node, (lon, lat) in m.place.items()
            if -123.8 <= lon <= -121.5 and 44.68 <= lat <= 45.8
        }
        return [
            (
                way,
                len(nodes),
                sum(node in nodes_in_extent for node in nodes),
                len(m.tags.get(way, [])),
            )
            for way, nodes in m.members.items()
            if nodes_in_extent.intersection(nodes)
            or any(
                segments_cross(*s, *edge) or is_on_segment(edge[0], *s)
                for s in m.lines.get(way, ())
                for edge in consecutive_pairs(corners)
            )
        ]

    def extent_polygon(self):
        rows = []
        for way in filter(self.map.located, self.map.members):
            west, south, east, north = bounds(
                [self.map.place[node] for node in self.map.located(way)]
            )
            dx, dy = (east - west) / 20, (north - south) / 20
            west, south, east, north = west - dx, south - dy, east + dx, north + dy
            a, b, c, d = ring = [
                project(*p)
                for p in ((west, south), (east, south), (east, north), (west, north))
            ]
            rows.append(
                (
                    way,
                    ((c[0] - a[0]) * (d[1] - b[1]) - (c[1] - a[1]) * (d[0] - b[0])) / 2,
                    *bounds(ring),
                )
            )
        return rows

    def duplicate_nodes(self):
        groups = [
            nodes
            for nodes in group_by_key(
                (p, n) for n, p in self.map.place.items()
            ).values()
            if len(nodes) > 1
        ]
        return [
            (n, min(nodes), len(nodes), len(set(self.map.ways_at.get(n, ()))))
            for nodes in groups
            for n in nodes
        ]

    def unnoded_crossings(self):
        m = self.map
        way_segments = [
            (way, segment) for way in m.highways for segment in m.lines.get(way, ())
        ]
        index = Segments([segment for _, segment in way_segments])
        candidate_pairs = (
            (a, s, *way_segments[i]) for a, s in way_segments for i in index.meeting(*s)
        )
        counts = Counter(
            (a, b) for a, s, b, t in candidate_pairs if a < b and segments_cross(*s, *t)
        )
        return [
            (
                *ways,
                n,
                any(m.values(w, "bridge", "tunnel") - {None, "no"} for w in ways),
            )
            for ways, n in counts.items()
        ]

    def near_miss_ends(self):
        m, rows = self.map, []
        segment_ways, segments = m.plane_segments(m.highways)
        for way in m.highways & m.members.keys():
            for node in {m.members[way][0], m.members[way][-1]} & m.xy.keys():
                hit = pick_nearest_hit(
                    [
                        hit
                        for hit in segments.within(m.xy[node], 10)
                        if segment_ways[hit[1]] != way
                    ]
                )
                if hit and sum(other in m.highways for other in m.ways_at[node]) == 1:
                    rows.append((node, way, segment_ways[hit[1]], round(hit[0], 2)))
        return rows

    def roundabout_audit(self):
        m, rows = self.map, []
        for line in m.chains:
            arm_count = len(m.arms(line))
            pair_count = m.pair_counts[f"j{line}"]
            outcomes = {
                "named": line in m.named_chains,
                "few_arms": arm_count < 2,
                "no_pairs": not pair_count,
                "paired": True,
            }
            rows.append(
                (
                    line,
                    not m.open_ends(line),
                    arm_count,
                    pair_count,
                    next(filter(outcomes.get, outcomes)),
                )
            )
        return rows

    def street_blocks(self):
        m, rows = self.map, []
        for way in m.named_highways & m.members.keys():
            nodes = m.members[way]
            split_indices = [
                i
                for i, node in enumerate(nodes)
                if i in (0, len(nodes) - 1) or node in m.shared
            ]
            for block_no, (a, b) in enumerate(consecutive_pairs(split_indices), 1):
                length = sum(
                    math.dist(p, q)
                    for p, q in consecutive_pairs(
                        [m.xy[n] for n in nodes[a : b + 1] if n in m.xy]
                    )
                )
                rows.append(
                    (way, block_no, nodes[a], nodes[b], b - a + 1, float(length))
                )
        return rows

    def road_components(self):
        m = self.map
        components = connected_components(
            m.highways & m.members.keys(),
            [m.highways.intersection(ways) for ways in m.ways_at.values()],
        )
        return [
            (way, component_id, len(ways))
            for component_id, ways in components.items()
            for way in ways
        ]

    def street_chains(self):
        m = self.map
        names = {
            way: name
            for way in m.highways & m.members.keys()
            if (name := least(m.values(way, "name")))
        }
        ways_by_node_and_name = group_by_key(
            ((node, name), way)
            for way, name in names.items()
            for node in m.members[way]
        )
        lengths = {row[0]: row[3] for row in self.way_lines()}
        streets = connected_components(names, ways_by_node_and_name.values()).items()
        return [
            (
                street_id,
                names[street_id],
                len(ways),
                sum(lengths.get(way, 0.0) for way in ways),
            )
            for street_id, ways in streets
        ]

    def intersection_clusters(self):
        positions = self.map.spots
        junction_groups = group_by_key(
            (key[1:], key[0]) for key in self.map.pairs if key[0] in positions
        ).values()
        edges = [
            (a, b)
            for ids in junction_groups
            for a, b in combinations(ids, 2)
            if math.dist(positions[a], positions[b]) <= 100
        ]
        return [
            (
                junction,
                cluster_id,
                len(ids),
                *(sum(positions[j][axis] for j in ids) / len(ids) for axis in (0, 1)),
            )
            for cluster_id, ids in connected_components(positions, edges).items()
            for junction in ids
        ]

    def network_nearest_junction(self):
        m = self.map
        neighbours = group_by_key(
            edge
            for way in m.highways
            for a, b in consecutive_pairs(m.located(way))
            for edge in ((a, b), (b, a))
        )
        queue = sorted((0.0, int(j), int(j)) for j in m.spots if j[0] != "j")
        visited = {}
        while queue:
            distance_ft, source, node = heapq.heappop(queue)
            distances = visited.setdefault(node, {})
            if (
                source not in distances
                and distance_ft <= min(distances.values(), default=distance_ft) + 1e-6
            ):
                distances[source] = distance_ft
                for neighbour in neighbours.get(node, ()):
                    heapq.heappush(
                        queue,
                        (
                            distance_ft + math.dist(m.xy[node], m.xy[neighbour]),
                            source,
                            neighbour,
                        ),
                    )
        return [
            (node, min(distances), min(distances.values()))
            for node, distances in visited.items()
        ]

    def street_rank(self):
        neighbours = group_by_key(
            {edge for _, a, b in self.map.pairs for edge in ((a, b), (b, a))}
        )
        scores = {name: 1 / len(neighbours) for name in neighbours}
        for _ in range(20):
            scores = {
                n: 0.15 / len(neighbours)
                + 0.85 * sum(scores[o] / len(neighbours[o]) for o in neighbours[n])
                for n in neighbours
            }
        return [(name, len(neighbours[name]), score) for name, score in scores.items()]


class NameResults(ReferenceTables):
    def grammar_keywords(self):
        return [
            (
                rule_set,
                word,
                rank,
                (self.names.rule_for(rule_set, word) or {"replacement": word})[
                    "replacement"
                ],
            )
            for rule_set, words in self.names.words.items()
            for rank, word in enumerate(words, 1)
        ]

    def name_rewrite(self):
        return [
            (raw, text, len(applied_rules))
            for raw in self.entries
            for text, applied_rules in [self.names.rewrite(raw)]
        ]

    def name_override(self):
        rules = {raw: self.names.override(text) for raw, text, _ in self.name_rewrite()}
        return [
            (raw, rule["rule_no"], *self.entries[raw][:4])
            for raw, rule in rules.items()
            if rule
        ]

    def name_split(self):
        return [(raw, *self.names.split(text)) for raw, text, _ in self.name_rewrite()]

    def name_abbreviate(self):
        def with_abbreviation(rule_set, part):
            return (
                part,
                (self.names.rule_for(rule_set, part) or {"replacement": part})[
                    "replacement"
                ],
            )

        split_names = self.name_split()
        return [
            (
                raw,
                *with_abbreviation("direction", p),
                *with_abbreviation("type", t),
                *with_abbreviation("direction", s),
            )
            for raw, p, _, t, s, _ in split_names
        ]

    def name_normalize(self):
        return [(raw, *entry[:7]) for raw, entry in self.entries.items()]

    def name_label_text(self):
        return [(raw, entry.label_text) for raw, entry in self.entries.items()]

    def name_label_flag(self):
        return [(raw, entry.label) for raw, entry in self.entries.items()]

    def attach_name_parts(self):
        return [
            (j, a, b, *first[:6], *second[:6])
            for j, a, b, first, second, _ in self.rich_pairs()
        ]

    def name_rejects(self):
        pair_counts = Counter(name for key in self.map.pairs for name in set(key[1:]))
        invalid_entries = {
            raw: entry
            for raw, entry in self.entries.items()
            if entry.status in ("rejected", "truncated")
        }
        return [
            (raw, e.status, e.label_text, len(self.map.carriers[raw]), pair_counts[raw])
            for raw, e in invalid_entries.items()
        ]

    def rule_usage(self):
        names_by_rule = group_by_key(
            (rule, raw) for raw, entry in self.entries.items() for rule in entry.rules
        )
        rules = [
            (r["rule_no"], r["rule_set"], names_by_rule.get(r["rule_no"], []))
            for r in self.table("name_rules")
        ]
        return [
            (rule_no, rule_set, len(names), least(names))
            for rule_no, rule_set, names in rules
        ]

    def unknown_street_types(self):
        untyped = {
            raw: e.name
            for raw, e in self.entries.items()
            if e.status == "ok" and not e.type and " " in e.name
        }
        names_by_last_word = group_by_key(
            (name.split(" ")[-1].lower(), raw) for raw, name in untyped.items()
        )
        return [
            (
                word,
                len(raw_names),
                len({way for raw in raw_names for way in self.map.carriers[raw]}),
                min(raw_names),
            )
            for word, raw_names in names_by_last_word.items()
            if word.isalpha()
        ]

    def abbreviation_collisions(self):
        way_counts = {raw: len(ways) for raw, ways in self.map.carriers.items()}
        names_by_label = group_by_key(
            (e.label_text.lower(), raw)
            for raw, e in self.entries.items()
            if e.status != "rejected"
        )
        return [
            (
                raw,
                key,
                len(raw_names),
                way_counts[raw],
                max(sorted(raw_names), key=way_counts.get),
            )
            for key, raw_names in names_by_label.items()
            if len(raw_names) > 1
            for raw in raw_names
        ]

    def street_name_typos(self):
        junctions_by_pair = group_by_key(
            (tuple(sorted(names)), junction) for junction, *names in self.map.pairs
        )
        similar_pairs = [
            (a, b)
            for a, b in junctions_by_pair
            if is_within_edit_distance(a.lower(), b.lower(), 2)
        ]
        return [
            (
                a,
                b,
                edit_distance(a.lower(), b.lower()),
                len(set(junctions_by_pair[a, b])),
            )
            for a, b in similar_pairs
        ]

    def alias_groups(self):
        alias_sets = [
            names
            for way in self.map.tags
            if len(names := self.map.names(way) - {None, ""}) > 1
        ]
        direct_aliases = group_by_key(
            {(a, b) for names in alias_sets for a in names for b in names - {a}}
        )
        groups = connected_components(direct_aliases, alias_sets).items()
        return [
            (name, group_id, len(names), len(direct_aliases[name]))
            for group_id, names in groups
            for name in names
        ]

    def similar_street_names(self):
        base_names = sorted(
            {entry.name.lower() for entry in self.entries.values() if entry.name}
        )
        trigrams = {
            name: {name[i : i + 3] for i in range(len(name) - 2)}
            for name in base_names
            if len(name) >= 3
        }
        scored_pairs = (
            (a, b, len(p & q) / len(p | q))
            for (a, p), (b, q) in combinations(trigrams.items(), 2)
            if p & q
        )
        return [row for row in scored_pairs if row[2] >= 0.7]

    def suspect_pairs(self):
        rows = []
        for junction, a, b, first, second, _ in self.rich_pairs():
            is_unparsed = None in (first.label_text, second.label_text)
            has_same_label = (
                not is_unparsed
                and first.label_text.lower() == second.label_text.lower()
            )
            flags = (
                (junction, b, a) not in self.map.pairs,
                has_same_label,
                is_unparsed,
                False in (first.label, second.label),
            )
            if any(flags):
                rows.append((junction, a, b, *flags))
        return rows

    def autocomplete_prefixes(self):
        labelled_streets = {
            (junction, e.label_text, e.name.lower())
            for junction, _, _, e, _, _ in self.rich_pairs()
            if e.label
        }
        junction_counts = Counter(
            street for _, street in {row[:2] for row in labelled_streets}
        )
        streets_by_prefix = group_by_key(
            {
                (name[:n], street)
                for _, street, name in labelled_streets
                for n in range(1, 7)
            }
        )
        return [
            (prefix, rank, street, junction_counts[street])
            for prefix, matches in streets_by_prefix.items()
            for rank, street in enumerate(
                sorted(matches, key=lambda s: (-junction_counts[s], s))[:5], 1
            )
        ]


class BoundaryResults(ReferenceTables):
    def layer_harmonize(self):
        ranks = {
            layer: rank
            for family in (REGION_LAYERS, ZIP_LAYERS)
            for rank, layer in enumerate(family, 1)
        }
        return [
            (f.layer, f.id, ranks[f.layer], f.label, self.land.own[f].area)
            for f in self.features
        ]

    def boundary_ingest(self):
        return [
            (
                *f.id,
                f.layer,
                f.label,
                len(raw_rings),
                sum(map(len, raw_rings)),
                Arrangement({f: rings}).measure(set)[f].area,
            )
            for f, (raw_rings, rings) in self.delivered.items()
        ]

    def boundary_validity(self):
        rows = []
        for feature, row in self.features.items():
            rings = layers.parse_rings(row["geom"])
            edges = [
                edge for ring in rings for edge in consecutive_pairs(ring + ring[:1])
            ]
            index = Segments(edges)
            issues = {
                "no_geometry": not any(rings),
                "open_ring": any(ring[:1] != ring[-1:] for ring in rings),
                "short_ring": any(len(set(ring)) < 3 for ring in rings),
                "repeated_vertex": any(
                    p == q for ring in rings for p, q in consecutive_pairs(ring)
                ),
                "self_crossing": any(
                    segments_cross(*edge, *edges[i])
                    for edge in edges
                    for i in index.meeting(*edge)
                ),
                "no_label": not feature.label,
                "bad_zip": feature.layer in ZIP_LAYERS
                and not re.fullmatch("(9[0-9]{4})?", feature.label),
            }
            rows += [
                (feature.layer, feature.id, issue)
                for issue in filter(issues.get, issues)
            ]
        return rows

    def layer_overlaps(self):
        def get_same_layer_pairs(features):
            return [
                (a, b)
                for a, b in combinations(sorted(features), 2)
                if a.layer == b.layer
            ]

        feature_measures = self.land.own
        overlaps = drop_slivers(
            self.land.arrangement.measure(get_same_layer_pairs)
        ).items()
        return [
            (
                a.layer,
                a.id,
                b.id,
                m.area,
                m.area / min(feature_measures[a].area, feature_measures[b].area),
                a.label == b.label,
            )
            for (a, b), m in overlaps
        ]

    def clip_boundaries(self):
        clipped = drop_slivers(
            self.land.arrangement.measure(
                lambda features: features - {EXTENT} if EXTENT in features else ()
            )
        )
        return [
            (*f, m.area, m.area / self.land.own[f].area, *m.bounds)
            for f, m in clipped.items()
        ]

    def clip(self):
        parts = self.land.arrangement.measure(
            lambda features: {
                (f.layer, EXTENT in features) for f in features - {EXTENT}
            }
        )
        return [
            (layer, parts[layer, True].area, parts[layer, False].area)
            for layer in {layer for layer, _ in parts}
        ]

    def overlay_union(self):
        def get_group_keys(features):
            is_covered = any(f.layer in REGION_LAYERS for f in features)
            return [
                tuple(get_layer_label(features, layer) for layer in REGION_LAYERS)
            ] * is_covered

        return [
            (*labels, m.area)
            for labels, m in drop_slivers(
                self.land.arrangement.measure(get_group_keys)
            ).items()
        ]

    def _priorities(self, family):
        def get_group_keys(features):
            label = resolve_label(features, family)
            return [
                (*(get_layer_label(features, layer) for layer in family), label)
            ] * (label is not None)

        return [
            (*labels, m.area)
            for labels, m in drop_slivers(
                self.land.arrangement.measure(get_group_keys)
            ).items()
        ]

    def region_priority(self):
        return self._priorities(REGION_LAYERS)

    def zip_priority(self):
        return self._priorities(ZIP_LAYERS)

    def dissolve_layers(self):
        counts = Counter((f.layer, f.label) for f in self.features)
        dissolved = self.land.arrangement.measure(
            lambda features: {(f.layer, f.label) for f in features - {EXTENT}}
        )
        return [
            (*key, counts[key], m.area, m.perimeter)
            for key, m in drop_slivers(dissolved).items()
        ]

    def compile_regions(self):
        return [
            (label, m.area, m.perimeter, *m.bounds)
            for label, m in self.land.compiled(REGION_LAYERS).items()
        ]

    def compile_zips(self):
        return [
            (label, m.area, m.perimeter, *m.bounds)
            for label, m in self.land.compiled(ZIP_LAYERS).items()
        ]

    def boundary_shapefile_export(self):
        compiled = {"region": self.compile_regions(), "zip": self.compile_zips()}
        return [
            (family, as_stored(row[0]) or "", *row[1:3])
            for family, rows in compiled.items()
            for row in rows
        ]

    def region_zip_crosswalk(self):
        get_region, get_zip = map(self.land.labeller, (REGION_LAYERS, ZIP_LAYERS))
        regions, zip_codes = map(self.land.compiled, (REGION_LAYERS, ZIP_LAYERS))
        overlaps = drop_slivers(
            self.land.arrangement.measure(
                lambda features: (
                    [(get_region(features), get_zip(features))]
                    if get_region(features) and get_zip(features)
                    else ()
                )
            )
        )
        regions_by_zip = group_by_key(
            (z, (-math.floor(m.area + 1e-6), r)) for (r, z), m in overlaps.items()
        )
        return [
            (
                r,
                z,
                m.area,
                m.area / regions[r].area,
                m.area / zip_codes[z].area,
                r == min(regions_by_zip[z])[1],
            )
            for (r, z), m in overlaps.items()
        ]

    def region_neighbours(self):
        borders = self.land.arrangement.borders(self.land.labeller(REGION_LAYERS))
        return [
            (*regions, length) for regions, length in borders.items() if length >= 1
        ]

    def coverage_gaps(self):
        west, south, east, north = (
            math.floor(c / 52800) for c in bounds(layers.EXTENT_RING)
        )
        corners = ((0, 0), (1, 0), (1, 1), (0, 1))
        tiles = {
            layers.Feature("tile", (x, y), ""): [
                [((x + dx) * 52800.0, (y + dy) * 52800.0) for dx, dy in corners]
            ]
            for x in range(west, east + 1)
            for y in range(south, north + 1)
        }
        predicates = (
            lambda features: EXTENT in features,
            *map(self.land.labeller, (REGION_LAYERS, ZIP_LAYERS)),
        )
        parts = Arrangement(
            {**self.land.shapes, **tiles, EXTENT: [layers.EXTENT_RING]}
        ).measure(
            lambda features: [
                (f.id, predicate)
                for f in features
                if f.layer == "tile"
                for predicate in predicates
                if predicate(features)
            ]
        )
        rows = [
            (
                *f.id,
                *(
                    parts[f.id, predicate].area * (parts[f.id, predicate].area >= 1)
                    for predicate in predicates
                ),
            )
            for f in tiles
        ]
        return [row for row in rows if row[2]]

    def label_points(self):
        return [
            (request["request_id"], *self.land.labels_at(position(request)))
            for request in self.requests
        ]

    def assign_jurisdictions(self):
        return [
            (*key, *self.land.labels_at(point)) for key, point in self.map.pairs.items()
        ]

    def assign_region(self):
        return [row[:4] for row in self.assign_jurisdictions()]

    def assign_zip(self):
        return [row[:3] + row[4:] for row in self.assign_jurisdictions()]

    def source_conflicts(self):
        rows = []
        for junction, point in self.map.spots.items():
            features = self.land.arrangement.covering(point)
            layer_labels = [
                (layer, value)
                for layer in REGION_LAYERS + ZIP_LAYERS
                if (value := get_layer_label(features, layer))
            ]
            for kind, (preferred, *others) in group_by_key(
                (layer_label[0][:-2], layer_label) for layer_label in layer_labels
            ).items():
                rows += [
                    (junction, layer, kind, *preferred, value)
                    for layer, value in others
                    if value != preferred[1]
                ]
        return rows

    def relabel_after_delivery(self):
        labels = [
            (j, self.land.labels_at(point), self.enlarged_land.labels_at(point))
            for j, point in self.map.spots.items()
        ]
        return [
            (junction, old[0], new[0], old[1], new[1])
            for junction, old, new in labels
            if old != new
        ]

    def street_jurisdiction_lengths(self):
        totals = Counter()
        for way in self.map.named_highways:
            for p, q in self.map.lines.get(way, ()):
                for a, b in self.land.arrangement.split(project(*p), project(*q)):
                    labels = self.land.labels_at(((a[0] + b[0]) / 2, (a[1] + b[1]) / 2))
                    totals[
                        way, *labels, least(self.map.values(way, "name"))
                    ] += math.dist(a, b)
        return [(*key, length) for key, length in totals.items() if length >= 1]

    def jurisdiction_totals(self):
        levels = {("all", None, None): []} | group_by_key(
            (level, (junction, street))
            for junction, street, _, region, zip_code in self.assign_jurisdictions()
            for level in (
                ("zip", region, zip_code),
                ("region", region, None),
                ("all", None, None),
            )
        )
        return [
            (
                *level,
                len(rows),
                len(dict(rows)),
                sum(j[0] == "j" for j in dict(rows)),
                len({s for _, s in rows}),
            )
            for level, rows in levels.items()
        ]


def as_stored(value):
    """Return the value as it would be read back after a shapefile round trip."""
    return (
        value.encode()[:254].decode(errors="ignore").rstrip(" ") or None
        if isinstance(value, str)
        else value
    )


def get_tracked_fields(row):
    return row[13], row[14], row[6], row[12]


class FeedResults(ReferenceTables):
    def intersection_feed(self):
        return list(self.export(self.map).values())

    table_publish = intersection_feed

    def export_projection(self):
        return [row[:-1] for row in self.intersection_feed()]

    def export_table(self):
        return [
            (row[-1], *key, *get_tracked_fields(row))
            for key, row in self.export(self.map).items()
        ]

    def shapefile_export(self):
        return [tuple(map(as_stored, row)) for row in self.intersection_feed()]

    shapefile_publish = feed_map_reload = shapefile_export

    def changed_sides(self, other_tables):
        """Return each side of a street pair whose name parts differ under the name rules of `other_tables`."""
        sides = [
            (row[-1], side, key[side])
            for key, row in self.export(self.map).items()
            for side in (1, 2)
        ]
        rows = [
            (
                *side,
                *self.names.entry(side[2])[:4],
                *other_tables.names.entry(side[2])[:4],
            )
            for side in sides
        ]
        return [row for row in rows if row[3:7] != row[7:]]

    def feed_catch_up(self):
        return list(self.export(self.edited_map, self.enlarged_land).values())

    def snapshot_publish(self):
        return [
            (
                month,
                region,
                month == "2024_03",
                len(serial_ids),
                min(serial_ids),
                max(serial_ids),
            )
            for month, street_map in (
                ("2023_12", self.map),
                ("2024_03", self.edited_map),
            )
            for region, serial_ids in group_by_key(
                (row[6], row[-1]) for row in self.export(street_map).values()
            ).items()
        ]

    def feed_upsert(self):
        old = self.export(self.map)
        new = self.export(self.edited_map)
        rows = [
            (row[-1], "delete", *key, *get_tracked_fields(row))
            for key, row in old.items()
            if key not in new
        ]
        rows += [
            (old[k][-1], "update", *k, *get_tracked_fields(r))
            for k, r in new.items()
            if get_tracked_fields(old.get(k, r)) != get_tracked_fields(r)
        ]
        inserted = enumerate((key for key in new if key not in old), len(old) + 1)
        return rows + [
            (serial_id, "insert", *key, *get_tracked_fields(new[key]))
            for serial_id, key in inserted
        ]

    def street_gazetteer(self):
        labelled_pairs = [
            (j, a, first, second, point, *self.land.labels_at(point))
            for j, a, _, first, second, point in self.rich_pairs()
        ]
        rows = []
        for key, pairs in group_by_key(
            ((p[2].label_text, p[5]), p)
            for p in labelled_pairs
            if p[2].label_text and p[5]
        ).items():
            zip_by_junction = {p[0]: p[6] for p in pairs}
            zip_counts = Counter(filter(None, zip_by_junction.values()))
            counts = (
                len(zip_by_junction),
                len({p[3].label_text for p in pairs} - {None}),
                len({p[1] for p in pairs}),
            )
            rows.append(
                (
                    *key,
                    *counts,
                    max(sorted(zip_counts), key=zip_counts.get, default=None),
                    *bounds(p[4] for p in pairs),
                )
            )
        return rows

    def ambiguous_intersections(self):
        junction_groups = group_by_key(
            (
                (
                    *sorted({first.label_text.lower(), second.label_text.lower()}),
                    self.land.labels_at(point)[0],
                ),
                (junction, point),
            )
            for junction, _, _, first, second, point in self.rich_pairs()
            if first.label_text and second.label_text
        )
        ambiguous_groups = {
            key: dict(rows)
            for key, rows in junction_groups.items()
            if len(key) == 3 and key[2] and len(dict(rows)) > 1
        }
        bboxes = {
            key: bounds(positions.values())
            for key, positions in ambiguous_groups.items()
        }
        return [
            (*key, len(ambiguous_groups[key]), math.dist(bbox[:2], bbox[2:]))
            for key, bbox in bboxes.items()
        ]

    def junction_documents(self):
        positions = self.map.spots
        streets_by_junction = group_by_key(
            sorted(
                {
                    (p[0], entry.label_text)
                    for p in self.rich_pairs()
                    for entry in p[3:5]
                    if entry.label
                }
            )
        )
        return [
            (
                junction,
                " & ".join(streets),
                len(streets),
                *self.land.labels_at(positions[junction]),
                *positions[junction],
            )
            for junction, streets in streets_by_junction.items()
            if len(streets) > 1 and junction in positions
        ]


class SearchResults(ReferenceTables):
    def _labels(self, request):
        sides = re.split(" & | [aA][nN][dD] ", request["query_text"] or "", maxsplit=1)
        texts = [self.names.entry(side.strip(" ")).label_text for side in sides]
        return (
            tuple(text.lower() for text in texts)
            if len(texts) == 2 and all(texts)
            else None
        )

    @cached_property
    def _known(self):
        labelled_pairs = (
            (first.label_text, second.label_text, (j, *point))
            for j, _, _, first, second, point in self.rich_pairs()
        )
        return group_by_key(
            {
                ((a.lower(), b.lower()), junction)
                for a, b, junction in labelled_pairs
                if a and b
            }
        )

    def geocode_requests(self):
        rows = []
        for request in self.requests:
            labels, hint = self._labels(request), (request["city_hint"] or "").lower()
            matches = self._known.get(labels, [])
            matches = [
                row
                for row in matches
                if not hint or (self.land.labels_at(row[1:])[0] or "").lower() == hint
            ]
            status = (
                ("none", "unique", "ambiguous")[min(len(matches), 2)]
                if labels
                else "unparsed"
            )
            rows.append(
                (
                    request["request_id"],
                    status,
                    len(matches),
                    *min(matches, default=(None,) * 3),
                )
            )
        return rows

    def geocode_fuzzy(self):
        blocking_index = group_by_key(
            ((side, pair[1 - side]), pair) for pair in self._known for side in (0, 1)
        )
        rows = []
        for request in self.requests:
            if (labels := self._labels(request)) and labels not in self._known:
                candidates = (
                    (side, pair)
                    for side in (0, 1)
                    for pair in blocking_index.get((side, labels[1 - side]), ())
                )
                matches = [
                    (edit_distance(p[s], labels[s]), p)
                    for s, p in candidates
                    if is_within_edit_distance(p[s], labels[s], 2)
                ]
                rows += [
                    (request["request_id"], *pair, distance, len(self._known[pair]))
                    for distance, pair in sorted(matches)[:1]
                ]
        return rows

    def _nearest(self, segments, radius):
        for request in self.requests:
            yield request["request_id"], None not in position(
                request
            ) and pick_nearest_hit(segments.within(position(request), radius))

    def reverse_geocode(self):
        ids = sorted(self.map.spots)
        first_pair_by_junction = {key[0]: key for key in reversed(self.map.pairs)}
        hits = self._nearest(
            Segments([(self.map.spots[junction],) * 2 for junction in ids]), 500
        )
        return [
            (
                (id_, *first_pair_by_junction[ids[hit[1]]], round(hit[0], 2))
                if hit
                else (id_, *[None] * 4)
            )
            for id_, hit in hits
        ]

    def snap_to_street(self):
        ways, segments = self.map.plane_segments(self.map.named_highways)
        return [
            (
                (
                    id_,
                    ways[hit[1]],
                    least(self.map.values(ways[hit[1]], "name")),
                    round(hit[0], 2),
                    *hit[2],
                )
                if hit
                else (id_, *[None] * 5)
            )
            for id_, hit in self._nearest(segments, 200)
        ]

    def approx_top_searches(self):
        normalized_queries = (
            " ".join(filter(None, (r["query_text"] or "").lower().split(" ")))
            for r in self.requests
        )
        counts = Counter(filter(None, normalized_queries))
        total = counts.total()
        return [(query, n, total) for query, n in counts.items() if n >= 0.0015 * total]

    def stream_geocode(self):
        hourly_totals = Counter(map(hour, self.requests))
        counts = Counter(
            (hour(request), row[1])
            for request, row in zip(self.requests, self.geocode_requests())
        )
        return [
            (start, status, n, n / hourly_totals[start])
            for (start, status), n in counts.items()
        ]

    def stream_region_demand(self):
        on_time_requests = [
            r
            for r in self.requests
            if r["received_at"] - r["requested_at"] <= timedelta(hours=1)
        ]
        devices = group_by_key(
            ((hour(r), self.land.labels_at(position(r))[0]), r["device_id"])
            for r in on_time_requests
        )
        return [
            (*key, len(ids), len(set(ids) - {None})) for key, ids in devices.items()
        ]

    def stream_search_sessions(self):
        sessions = []
        requests_with_device = [r for r in self.requests if r["device_id"] is not None]
        for device, requested_at, picked in sorted(
            (r["device_id"], r["requested_at"], r["picked_node_id"] is not None)
            for r in requests_with_device
        ):
            if (
                sessions
                and sessions[-1][0] == device
                and requested_at - sessions[-1][2] <= timedelta(minutes=30)
            ):
                _, start, _, n, n_picked = sessions.pop()
                sessions.append((device, start, requested_at, n + 1, n_picked + picked))
            else:
                sessions.append((device, requested_at, requested_at, 1, int(picked)))
        return sessions


class EditResults(ReferenceTables):
    def apply_node_edits(self):
        return [
            (n["id"], n["version_no"], n["tstamp"], *position(n), n["edited"])
            for n in self.edited_nodes
        ]

    def apply_way_edits(self):
        m = self.edited_map
        applied_versions = {
            w: edits[-1]["version_no"]
            for w, edits in self.versions("way_edits", "way_id").items()
        }
        return [
            (
                way,
                applied_versions.get(way),
                len(m.members.get(way, [])),
                *(m.members.get(way, [None])[i] for i in (0, -1)),
            )
            + (len(set(m.tags.get(way, []))), least(m.values(way, "name")))
            for way in m.members.keys() | m.tags.keys()
        ]

    def cross_streets_refresh(self):
        old, new = self.map.pairs, self.edited_map.pairs
        rows = [
            (*key, "removed", *point, None, None)
            for key, point in old.items()
            if key not in new
        ]
        rows += [
            (*key, "added", None, None, *point)
            for key, point in new.items()
            if key not in old
        ]
        moved_pairs = [
            (key, old[key], new[key])
            for key in old.keys() & new.keys()
            if old[key] != new[key]
        ]
        return rows + [
            (*key, "moved", *p, *q)
            for key, p, q in moved_pairs
            if None in p + q or math.dist(p, q) > 0.01
        ]

    def cross_street_history(self):
        def get_pairs_as_of(batch):
            snapshot = ReferenceTables(None)
            snapshot.map = self.map
            snapshot.table = lambda name: [
                row for row in self.table(name) if row.get("batch_no", batch) <= batch
            ]
            return snapshot.edited_map.pairs

        batches = sorted(
            {
                row["batch_no"]
                for table in ("node_edits", "way_edits")
                for row in self.table(table)
            }
        )
        rows, open_versions = [], {}
        for batch, pairs in [
            (None, self.map.pairs),
            *((batch, get_pairs_as_of(batch)) for batch in batches),
            (None, {}),
        ]:
            current_pairs = {
                (key, *(c and round(c) for c in point)) for key, point in pairs.items()
            }
            rows += [
                (*pair[0], open_versions.pop(pair), batch, *pair[1:])
                for pair in open_versions.keys() - current_pairs
            ]
            open_versions = dict.fromkeys(current_pairs, batch) | open_versions
        return rows

    def way_name_history(self):
        def get_name(edit):
            return (
                None
                if edit["edit_kind"] == "delete"
                else least(t["v"] for t in edit["tags"] or [] if t["k"] == "name")
            )

        rows = []
        for way, edits in self.versions("way_edits", "way_id").items():
            states = [(0, least(self.map.values(way, "name")), None)] * (
                way in self.map.tags
            )
            states += [
                (edit["version_no"], get_name(edit), edit["tstamp"]) for edit in edits
            ]
            runs = [next(run) for _, run in groupby(states, key=lambda state: state[1])]
            rows += [
                (way, *run, next_run and next_run[2], not next_run)
                for run, next_run in zip(runs, [*runs[1:], None])
            ]
        return rows

    def stream_node_upsert(self):
        return [
            (
                node,
                latest["version_no"],
                latest["tstamp"],
                latest["edit_kind"] == "delete",
                *position(latest),
                len(earlier) + 1,
            )
            for node, (*earlier, latest) in self.versions(
                "node_edits", "node_id"
            ).items()
        ]

    def stream_cross_streets(self):
        return [
            (*key, *point)
            for key, point in ReferenceStreetMap(
                self.table("nodes"), *self.edited_ways
            ).pairs.items()
        ]

    def stream_name_rejects(self):
        edits = [
            edit
            for versions in self.versions("way_edits", "way_id").values()
            for edit in versions
        ]
        timestamps_by_name = group_by_key(
            (v, e["tstamp"])
            for e in edits
            for v in {t["v"] for t in e["tags"] or [] if t["k"] in NAME_KEYS}
            if v
        )
        rows = [
            (
                raw,
                self.names.entry(raw).status,
                len(timestamps),
                min(timestamps),
                max(timestamps),
            )
            for raw, timestamps in timestamps_by_name.items()
        ]
        return [row for row in rows if row[1] in ("rejected", "truncated")]


class ExpectedResults(
    MapResults, NameResults, BoundaryResults, FeedResults, SearchResults, EditResults
):
    """Expected rows for all jobs, computed from one folder of input tables."""
