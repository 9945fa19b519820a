"""In-memory reference implementation of the street map, backed by dictionaries."""

import math
from collections import Counter, defaultdict
from functools import cached_property

from tests.brute_force.shapes import Segments, is_on_segment, project, orientation

NAME_KEYS = ("name", "name_1", "alt_name")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def least(values):
    return min((value for value in values if value is not None), default=None)


def connected_components(vertices, cliques):
    """Return the sorted vertices of each connected component, keyed by its smallest vertex."""
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for clique in cliques:
        roots = {find_root(vertex) for vertex in clique}
        parent.update(dict.fromkeys(roots, min(roots, default=None)))
    return group_by_key((find_root(vertex), vertex) for vertex in sorted(parent))


def consecutive_pairs(points):
    return list(zip(points, points[1:]))


def length_and_centroid(segments):
    weights = [math.dist(p, q) for p, q in segments]
    weighted_sums = (
        math.fsum(w * (p[i] + q[i]) / 2 for w, (p, q) in zip(weights, segments))
        for i in (0, 1)
    )
    return sum(math.dist(project(*p), project(*q)) for p, q in segments), *(
        total / math.fsum(weights) for total in weighted_sums
    )


class ReferenceStreetMap:
    def __init__(self, nodes, way_nodes, way_tags):
        self.nodes = {node["id"]: node for node in nodes}
        coords_by_node = {
            id_: tuple((node["geom"] or {"x": None}).values())
            for id_, node in self.nodes.items()
        }
        self.place = {
            n: p
            for n, p in coords_by_node.items()
            if None not in p and abs(p[0]) <= 180 and abs(p[1]) < 90
        }
        self.xy = {node: project(*lon_lat) for node, lon_lat in self.place.items()}
        self.members = group_by_key(
            (r["way_id"], r["node_id"])
            for r in sorted(way_nodes, key=lambda r: r["sequence_id"])
        )
        self.ways_at = group_by_key((r["node_id"], r["way_id"]) for r in way_nodes)
        self.tags = group_by_key((r["way_id"], (r["k"], r["v"])) for r in way_tags)
        self.highways, self.named = (
            {way for way in self.tags if self.values(way, key)}
            for key in ("highway", "name")
        )
        self.named_highways = self.highways & self.named

    def values(self, way, *keys):
        return {v for k, v in self.tags.get(way, ()) if k in keys}

    def names(self, way):
        return self.values(way, *NAME_KEYS)

    def located(self, way):
        return [node for node in self.members.get(way, ()) if node in self.place]

    @cached_property
    def lines(self):
        lines = {
            way: consecutive_pairs([self.place[node] for node in self.located(way)])
            for way in self.members
        }
        return {
            way: valid_segments
            for way, line in lines.items()
            if (valid_segments := [(p, q) for p, q in line if p != q])
        }

    @cached_property
    def shared(self):
        highways_by_node = {
            node: [way for way in ways if way in self.named_highways]
            for node, ways in self.ways_at.items()
        }
        return {node: ways for node, ways in highways_by_node.items() if len(ways) > 1}

    @cached_property
    def line_ends(self):
        ways = [
            way for way in self.lines if "roundabout" in self.values(way, "junction")
        ]
        return group_by_key(
            (end, way)
            for way in ways
            for end in (self.lines[way][0][0], self.lines[way][-1][1])
        )

    @cached_property
    def chains(self):
        incident_ways = self.line_ends.values()
        return connected_components(
            {way for ways in incident_ways for way in ways},
            [ways for ways in incident_ways if len(ways) == 2],
        )

    def chain_segments(self, chain_id):
        return [segment for way in self.chains[chain_id] for segment in self.lines[way]]

    def open_ends(self, chain_id):
        endpoints = {
            end
            for way in self.chains[chain_id]
            for end in (self.lines[way][0][0], self.lines[way][-1][1])
        }
        open_endpoints = {end for end in endpoints if len(self.line_ends[end]) != 2}
        return open_endpoints if len(open_endpoints) == 2 else set()

    @cached_property
    def on_chain(self):
        node_ids = list(self.place)
        points = Segments([(self.place[node],) * 2 for node in node_ids])
        nodes_by_chain = {}
        for chain_id in self.chains:
            candidates = (
                (node_ids[i], p, q)
                for p, q in self.chain_segments(chain_id)
                for i in points.meeting(p, q)
            )
            endpoints = self.open_ends(chain_id)
            nodes_by_chain[chain_id] = {
                node
                for node, p, q in candidates
                if is_on_segment(self.place[node], p, q)
                and self.place[node] not in endpoints
            }
        return nodes_by_chain

    def arms(self, chain_id):
        return {
            way
            for node in self.on_chain[chain_id]
            for way in self.ways_at.get(node, ())
            if way in self.named
        }

    def _covers(self, chain_id, way):
        for covered_to, segment_end in map(sorted, self.lines[way]):
            collinear = [
                sorted(s)
                for s in self.chain_segments(chain_id)
                if not any(orientation(covered_to, segment_end, end) for end in s)
            ]
            for start, stop in sorted(collinear):
                covered_to = (
                    max(covered_to, stop) if start <= covered_to else covered_to
                )
            if covered_to < segment_end:
                return False
        return True

    @cached_property
    def named_chains(self):
        chain_segments = [
            (chain_id, segment)
            for chain_id in self.chains
            for segment in self.chain_segments(chain_id)
        ]
        segments = Segments([segment for _, segment in chain_segments])
        named_ways = [
            way for ways in self.chains.values() for way in ways if way in self.named
        ]
        candidates = {
            (chain_segments[i][0], way)
            for way in named_ways
            for i in segments.meeting(*self.lines[way][0])
        }
        return {
            chain_id
            for chain_id, way in candidates
            if way in self.chains[chain_id] or self._covers(chain_id, way)
        }

    @cached_property
    def junctions(self):
        """Map each junction id to its position in degrees (or None) and its ways."""
        junctions = {
            str(node): (self.place.get(node), set(self.ways_at[node]))
            for node in self.shared
            if node in self.nodes
        }
        for chain_id in self.chains.keys() - self.named_chains:
            if len(self.arms(chain_id)) > 1:
                junctions[f"j{chain_id}"] = (
                    length_and_centroid(self.chain_segments(chain_id))[1:],
                    self.arms(chain_id),
                )
        return junctions

    @cached_property
    def pairs(self):
        """Map each (junction, first name, second name) to its projected position, in export order."""
        rows = {}
        for junction, (lon_lat, ways) in self.junctions.items():
            position, name_sets = project(*lon_lat) if lon_lat else (None, None), [
                self.names(way) for way in ways
            ]
            for first in set().union(*name_sets) - {None}:
                for names in name_sets:
                    if first not in names and None not in names:
                        rows.update(
                            {(junction, first, second): position for second in names}
                        )
        return dict(sorted(rows.items(), key=lambda row: (*row[0][1:], row[0][0])))

    @cached_property
    def spots(self):
        return {
            key[0]: position
            for key, position in self.pairs.items()
            if position[0] is not None
        }

    @cached_property
    def carriers(self):
        return group_by_key(
            (name, way) for way in self.tags for name in self.names(way) if name
        )

    @cached_property
    def pair_counts(self):
        return Counter(junction for junction, _, _ in self.pairs)

    def plane_segments(self, ways):
        way_segments = [
            (way, (project(*p), project(*q)))
            for way in sorted(ways)
            for p, q in self.lines.get(way, ())
        ]
        return [way for way, _ in way_segments], Segments(
            [segment for _, segment in way_segments]
        )
