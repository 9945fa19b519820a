"""Intersection search by text and by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.sql import with_columns_evaluated_once, exprs, literal
from junctura.operators.grid import (
    SEGMENT_COLUMNS,
    points_to_segments,
    distinct_positions,
    find_nearest_segments,
)
from junctura.operators.names import normalize
from junctura.operators.sieve import candidates
from junctura.operators.skew import join_spread
from junctura.rules import RuleBook
from junctura.sources.scratch import materialize

LABEL_COLUMNS = ["label_1", "label_2"]
QUERY_SIDES_SQL = "split(query_text, '(?i) (?:&|and) ', 2)"


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with the expressions ``columns``, assuming rows sharing a ``request_id`` are identical."""
    return requests.selectExpr("request_id", *columns).distinct()


def request_positions(requests: DataFrame) -> DataFrame:
    """Return one row per request with its planar coordinates ``x, y``."""
    return deduplicate_requests(requests, "geom.x AS x", "geom.y AS y")


def with_sides(requests: DataFrame) -> DataFrame:
    """Add ``side_1`` and ``side_2``, the trimmed text before and after the first ' & ' or ' and ', if there is one."""
    return with_columns_evaluated_once(requests, _sides=QUERY_SIDES_SQL).selectExpr(
        "* EXCEPT (_sides)",
        "IF(size(_sides) = 2, trim(_sides[0]), NULL) AS side_1",
        "trim(get(_sides, 1)) AS side_2",
    )


def parse_searches(requests: DataFrame, rules: RuleBook) -> DataFrame:
    """Replace ``query_text`` with ``label_1`` and ``label_2``, the lowercase display names of its two sides.

    A side that fails to parse is NULL. Each distinct side is parsed once, however many requests contain it.
    """
    queries = with_sides(requests)
    names = (
        queries.selectExpr("explode(array(side_1, side_2)) AS raw_name")
        .filter("raw_name != ''")
        .distinct()
    )
    labels = materialize(
        normalize(names, rules).selectExpr("raw_name", "lower(label_text) AS label")
    )
    for side in (1, 2):
        queries = queries.join(
            labels.toDF(f"side_{side}", f"label_{side}"), f"side_{side}", "left"
        )
    return queries.drop("query_text", "side_1", "side_2")


def _labelled_junctions(pairs: DataFrame, *columns: str) -> DataFrame:
    labels = pairs.selectExpr(
        "lower(s1_label_text) AS label_1",
        "lower(s2_label_text) AS label_2",
        "xstr_id",
        *columns,
    )
    return labels.filter("label_1 IS NOT NULL AND label_2 IS NOT NULL").distinct()


def build_search_index(pairs: DataFrame) -> DataFrame:
    """Index the match count and first junction by label pair and city ``hint``, where '' means no hint.

    Matches are pre-aggregated, so a popular search joins one row rather than every junction it matches.
    """
    hints = "explode(IF(region != '', array('', lower(region)), array(''))) AS hint"
    return (
        _labelled_junctions(pairs, "x", "y", hints)
        .groupBy(*LABEL_COLUMNS, "hint")
        .agg(*exprs("count(*) AS n", "min(struct(xstr_id, x, y)) AS first"))
    )


def geocode(parsed: DataFrame, index: DataFrame) -> DataFrame:
    """Replace both labels and ``city_hint`` with the match ``status``, match count and first matching junction."""
    status = """CASE WHEN label_1 IS NULL OR label_2 IS NULL THEN 'unparsed' WHEN n IS NULL THEN 'none'
        WHEN n = 1 THEN 'unique' ELSE 'ambiguous' END"""
    passthrough_cols = [
        column
        for column in parsed.columns
        if column not in (*LABEL_COLUMNS, "city_hint")
    ]
    queries = materialize(
        parsed.selectExpr("*", "lower(coalesce(city_hint, '')) AS hint")
    )
    join_key = [*LABEL_COLUMNS, "hint"]
    joined = join_spread(
        queries, candidates(index, queries.select(*join_key)), join_key, "left"
    )
    return joined.selectExpr(
        *passthrough_cols,
        f"{status} AS status",
        "coalesce(n, 0) AS n_matches",
        "first.*",
    )


def _unpivot_sides(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*",
        "stack(2, 1, label_2, label_1, 2, label_1, label_2) AS (side, anchor, text)",
    )


def suggest_pairs(parsed: DataFrame, pairs: DataFrame, max_distance: int) -> DataFrame:
    """For each unmatched search, suggest the closest known pair by edit distance that differs on one side only.

    Each known name is split into ``max_distance + 1`` segments, so at least one segment is unedited and appears at
    nearly the same offset in the query (Li, Deng, Wang and Feng, "Pass-Join", 2011). Joining on the segments as well
    as the matching side avoids comparing every search for a trunk road with its thousands of cross streets.
    """
    known_pairs = materialize(
        _labelled_junctions(pairs)
        .groupBy(*LABEL_COLUMNS)
        .agg(*exprs("count(*) AS n_junctions"))
    )
    parsed = parsed.filter("label_1 IS NOT NULL AND label_2 IS NOT NULL")
    unmatched = materialize(
        parsed.join(known_pairs, LABEL_COLUMNS, "left_anti").select(
            "request_id", *LABEL_COLUMNS
        )
    )

    k = max_distance
    segment_index_expr = f"explode(sequence(0, {k})) AS piece_no"
    start, stop = (
        f"int(n_chars * {index} div {k + 1})"
        for index in ("piece_no", "(piece_no + 1)")
    )
    name_segments = (
        _unpivot_sides(known_pairs)
        .selectExpr("*", "length(text) AS n_chars", segment_index_expr)
        .selectExpr(
            "side",
            "anchor",
            "n_chars",
            "piece_no",
            f"substr(text, {start} + 1, {stop} - {start}) AS piece",
            "text AS known_text",
            "struct(label_1, label_2, n_junctions) AS pair",
        )
    )
    probes = (
        _unpivot_sides(unmatched.select(*LABEL_COLUMNS).distinct())
        .selectExpr(
            "*",
            f"explode(sequence(greatest(length(text) - {k}, 0), length(text) + {k})) AS n_chars",
        )
        .selectExpr("*", segment_index_expr)
        .selectExpr("*", "explode(sequence(-piece_no, piece_no)) AS shift")
        .filter(
            f"abs(length(text) - n_chars - shift) <= {k} - piece_no AND {start} + shift >= 0"
        )
        .selectExpr(
            "*", f"substr(text, {start} + shift + 1, {stop} - {start}) AS piece"
        )
    )
    best_matches = (
        probes.join(
            name_segments.hint("merge"),
            ["side", "anchor", "n_chars", "piece_no", "piece"],
        )
        .selectExpr(
            *LABEL_COLUMNS, f"levenshtein(text, known_text, {k}) AS distance", "pair"
        )
        .filter("distance >= 0")
        .groupBy(*LABEL_COLUMNS)
        .agg(*exprs("min(struct(distance, pair)) AS best"))
    )
    return join_spread(unmatched, best_matches, LABEL_COLUMNS).selectExpr(
        "request_id",
        "best.pair.label_1",
        "best.pair.label_2",
        "best.distance",
        "best.pair.n_junctions",
    )


def _search_radii(radius: float) -> list[float]:
    return [radius / 5, radius]


def find_nearest_intersections(
    points: DataFrame, pairs: DataFrame, radius_ft: float
) -> DataFrame:
    """Add the nearest junction within the radius, its first name pair and ``distance_ft``; NULL if there is none."""
    junctions = pairs.groupBy("x", "y").agg(
        *exprs("min(struct(xstr_id, street_1, street_2)) AS first")
    )
    nearest = find_nearest_segments(
        distinct_positions(points),
        points_to_segments(junctions),
        _search_radii(radius_ft),
        ["first.xstr_id"],
    )
    return points.join(
        nearest.selectExpr("x", "y", "first.*", "round(distance, 2) AS distance_ft"),
        ["x", "y"],
        "left",
    )


def snap_points(points: DataFrame, segments: DataFrame, radius_ft: float) -> DataFrame:
    """Add the nearest way within the radius, ``distance_ft`` and the point ``snap_x, snap_y`` on it, or NULLs."""
    unique_segments = segments.groupBy(*SEGMENT_COLUMNS).agg(
        *exprs("min(struct(way_id, sequence_id)) AS first")
    )
    nearest = find_nearest_segments(
        distinct_positions(points), unique_segments, _search_radii(radius_ft), ["first"]
    ).selectExpr(
        "x",
        "y",
        "first.way_id",
        "round(distance, 2) AS distance_ft",
        "near_x AS snap_x",
        "near_y AS snap_y",
    )
    return points.join(nearest, ["x", "y"], "left")


def build_prefix_suggestions(
    pairs: DataFrame, max_prefix_length: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` visible streets by junction count for each name prefix up to ``max_prefix_length``."""
    visible_streets = pairs.filter("s1_label").selectExpr(
        "s1_label_text AS street", "lower(s1_name) AS name", "xstr_id"
    )
    junction_counts = visible_streets.groupBy("street").agg(
        *exprs("count(DISTINCT xstr_id) AS n_junctions")
    )
    prefixes = (
        visible_streets.select("street", "name")
        .filter("name != ''")
        .distinct()
        .selectExpr(
            "street",
            "name",
            f"explode(sequence(1, least(length(name), {max_prefix_length}))) AS n_chars",
        )
        .selectExpr("street", "substr(name, 1, n_chars) AS prefix")
        .distinct()
    )
    # Spark applies the per-prefix rank limit in each task before the shuffle, so common prefixes do not cause skew.
    rank = "row_number() OVER (PARTITION BY prefix ORDER BY n_junctions DESC, street) AS rank"
    return (
        prefixes.join(junction_counts, "street")
        .selectExpr("prefix", rank, "street", "n_junctions")
        .filter(f"rank <= {top_n}")
    )


def find_frequent_searches(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the normalized queries that account for at least ``min_share`` of all searches, with their counts.

    Deduplicating requests already requires a shuffle. After it, partial aggregation compacts the frequent queries
    as a sketch would, so exact counts cost little extra.
    """
    searches = deduplicate_requests(
        requests, "trim(regexp_replace(lower(query_text), ' +', ' ')) AS search"
    )
    counts = (
        searches.filter("search != ''")
        .groupBy("search")
        .agg(*exprs("count(*) AS est_count"))
    )
    total = counts.agg(F.expr("sum(est_count)")).scalar()
    return counts.withColumn("n_total", total).filter(
        f"est_count >= {literal(min_share)} * n_total"
    )
