"""Build a Merkle manifest of a corpus and an inclusion proof for each document.

A leaf is the SHA-256 of a row's fields, each serialized as ``-`` if null and as ``<UTF-8 byte length>:<value>``
otherwise. Leaves within a group (e.g. a source) are sorted by ``doc_id``. Each level is split into chunks of
``fanout`` siblings, the last of which may be shorter, and their parent is the SHA-256 of their concatenated hex
digests. This repeats until one node remains: the group's subroot. The subroots, sorted by group with nulls first,
are combined into the root in the same way.

Null and empty texts hash differently. See ``junctura.llm`` for other input edge cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from junctura.functions.sql import exprs, literal
from junctura.llm.corpus import deduplicate_documents, stage
from junctura.operators.ordering import number_rows
from junctura.operators.skew import join_spread
from junctura.sources.scratch import materialize_with_metrics
from junctura.sources.warehouse import Warehouse

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES_TABLE = "manifest_nodes"
TREES_TABLE = "manifest_trees"
# Number of levels to traverse before reusing an ancestor's precomputed proof path.
DEFAULT_STRIDE = 3

# Group tree ids start at 1.
_TOP_TREE_ID = 0
_PROOF_PATH_TYPE = "array<struct<before: binary, after: binary>>"
# Digests are stored as binary to halve the shuffle size, but hashed as hex strings.
_PARENT_DIGEST_SQL = "unhex(sha2(lower(hex(concat({0}.before, {1}, {0}.after))), 256))"
_NODE_KEY = ["tree", "level", "position"]
_ANCESTOR_PATH_SQL = f"""
WITH RECURSIVE climb (doc_id, leaf, tree, floor, start, level, position, folded, path, rests) AS (
    SELECT doc_id, digest, tree, level, position, level + size(path), coalesce(parent, position),
        IF(parent IS NULL, folded, {_PARENT_DIGEST_SQL.format("path[0]", "folded")}), path, rests
    FROM {{starts}}
    UNION ALL
    SELECT climb.doc_id, climb.leaf, climb.tree, climb.floor, climb.start, node.level + 1, node.parent,
        {_PARENT_DIGEST_SQL.format("node.path[0]", "climb.folded")}, concat(climb.path, node.path), node.rests
    FROM climb JOIN {{nodes}} AS node
        ON node.tree = climb.tree AND node.level = climb.level AND node.position = climb.position
    WHERE NOT climb.rests
)
SELECT * EXCEPT (rests) FROM (SELECT * FROM climb LIMIT ALL) AS climbed WHERE rests
"""


class Manifest(NamedTuple):
    """Materialized Merkle trees, stored as one DataFrame of nodes per level, leaves first.

    Each node has a ``tree``, ``level``, ``position`` and ``digest``. ``parent`` is the parent's position (NULL for
    a root), and ``path`` is the single proof step to it: the sibling digests ``before`` and ``after`` the node.
    """

    fields: tuple[str, ...]
    group: str
    fanout: int
    trees: DataFrame  # group_name with its tree id and width (leaf count)
    groups: list[DataFrame]  # levels of the per-group trees; leaves have a doc_id
    crown: list[
        DataFrame
    ]  # levels of the top tree over the subroots; leaves store the group's tree id as doc_id

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        root_row = self.crown[-1].select("digest").first()
        return root_row and root_row["digest"].hex()

    def subroots(self) -> DataFrame:
        """Return ``group_name``, ``n_documents`` and ``subroot`` per group, to locate differences between corpora."""
        subroots_df = self.crown[0].selectExpr(
            "doc_id AS tree", "lower(hex(digest)) AS subroot"
        )
        return self.trees.join(subroots_df, "tree").selectExpr(
            "group_name", "width AS n_documents", "subroot"
        )


def _hash_leaves(
    docs: DataFrame, fields: Sequence[str], group_col: str | None = None
) -> DataFrame:
    columns = dict.fromkeys(filter(None, ["doc_id", "text", group_col, *fields]))
    values = [f"string(`{field}`)" for field in fields]
    serialized_sql = ", ".join(
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return deduplicate_documents(
        docs.select(*(f"`{name}`" for name in columns))
    ).selectExpr(
        "bigint(doc_id) AS doc_id",
        f"unhex(sha2(concat({serialized_sql}), 256)) AS digest",
        *([f"`{group_col}` AS group_name"] if group_col else []),
    )


def _build_tree_levels(
    nodes: DataFrame, max_width: int, fanout: int
) -> list[DataFrame]:
    """Materialize each level, given leaves with their tree's ``width``. Window partitions contain only siblings."""
    sibling_window = (
        f"PARTITION BY tree, position div {fanout} ORDER BY position ROWS BETWEEN"
    )
    frames = {
        "before": "UNBOUNDED PRECEDING AND 1 PRECEDING",
        "after": "1 FOLLOWING AND UNBOUNDED FOLLOWING",
    }
    step_sql = ", ".join(
        f"aggregate(collect_list(digest) OVER ({sibling_window} {frame}), X'', (all, one) -> concat(all, one)) AS {side}"
        for side, frame in frames.items()
    )
    parent_sql = f"IF(width > 1, position div {fanout}, NULL) AS parent"
    levels = []
    while True:
        levels.append(
            stage(
                nodes.selectExpr(
                    "*",
                    f"{len(levels)} AS level",
                    parent_sql,
                    f"array(struct({step_sql})) AS path",
                )
            )
        )
        if max_width <= 1:
            return levels
        max_width = -(-max_width // fanout)
        nodes = (
            levels[-1]
            .filter(f"position = parent * {fanout}")
            .selectExpr(
                "tree",
                f"(width + {fanout - 1}) div {fanout} AS width",
                "parent AS position",
                f"{_PARENT_DIGEST_SQL.format('path[0]', 'digest')} AS digest",
            )
        )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _build_manifest_from_leaves(
    leaves: DataFrame, fields: Sequence[str], group_col: str, fanout: int
) -> Manifest:
    leaves, _ = number_rows(stage(leaves), ["group_name", "doc_id"], "place")
    leaves = leaves.selectExpr(
        "doc_id", "digest", "place", "struct(group_name) AS group_key"
    )
    group_stats = leaves.groupBy("group_key").agg(
        *exprs("min(place) AS tree", "count(*) AS width")
    )
    group_stats, metrics = materialize_with_metrics(
        group_stats, "coalesce(max(width), 0) AS widest"
    )
    indexed_leaves = join_spread(leaves, group_stats, "group_key").selectExpr(
        "tree", "width", "place - tree AS position", "digest", "doc_id"
    )
    group_levels = _build_tree_levels(indexed_leaves, metrics["widest"], fanout)

    subroots = (
        _union_all(group_levels)
        .filter("parent IS NULL")
        .selectExpr("tree AS doc_id", "digest")
    )
    subroots, last_position = number_rows(subroots, ["doc_id"], "position", after=-1)
    top_levels = _build_tree_levels(
        subroots.selectExpr(
            "*", f"{_TOP_TREE_ID}L AS tree", f"{last_position + 1}L AS width"
        ),
        last_position + 1,
        fanout,
    )
    trees = group_stats.select("group_key.group_name", "tree", "width")
    return Manifest(tuple(fields), group_col, fanout, trees, group_levels, top_levels)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    group_col: str = "source",
    fanout: int = 3,
) -> Manifest:
    """Hash each document once and materialize the Merkle trees over the resulting leaves.

    Leaves are numbered over sorted ranges, so the build stays parallel regardless of the size or number of groups.
    """
    if fanout < 2:
        raise ValueError("a node must have room for at least two children")
    return _build_manifest_from_leaves(
        _hash_leaves(docs, fields, group_col), fields, group_col, fanout
    )


def update_manifest(
    manifest: Manifest, docs: DataFrame, removed: DataFrame | None = None
) -> Manifest:
    """Return the manifest after deleting the ids in ``removed`` and then upserting ``docs``.

    The result equals a full rebuild, but only ``docs`` are read; stored leaves are reused for all other documents.
    A document may move to another group. Null, duplicate and unknown ids in ``removed`` are tolerated.
    """
    new_leaves = stage(_hash_leaves(docs, manifest.fields, manifest.group))
    stale_ids = new_leaves.select("doc_id")
    if removed is not None:
        stale_ids = stale_ids.union(removed.selectExpr("bigint(doc_id)").distinct())
    stored_leaves = (
        manifest.groups[0]
        .select("doc_id", "digest", "tree")
        .join(stale_ids, "doc_id", "left_anti")
    )
    unchanged_leaves = join_spread(stored_leaves, manifest.trees, "tree").select(
        new_leaves.columns
    )
    return _build_manifest_from_leaves(
        unchanged_leaves.union(new_leaves),
        manifest.fields,
        manifest.group,
        manifest.fanout,
    )


def save_manifest(manifest: Manifest, location: str) -> None:
    """Write the manifest's node and tree tables to durable storage, atomically replacing any previous version."""
    parts = {"groups": manifest.groups, "crown": manifest.crown}
    nodes = _union_all(
        [
            _union_all(levels).selectExpr("*", f"'{part}' AS part")
            for part, levels in parts.items()
        ]
    )
    heights = {part: len(levels) for part, levels in parts.items()}
    metadata = {
        "fields": manifest.fields,
        "group": manifest.group,
        "fanout": manifest.fanout,
        "heights": heights,
    }
    with Warehouse(nodes.sparkSession, location).commit(**metadata) as transaction:
        transaction.replace_all(**{NODES_TABLE: nodes, TREES_TABLE: manifest.trees})


def load_manifest(spark: SparkSession, location: str) -> Manifest:
    """Load the latest manifest at ``location``. Levels are in separate files, so reading one skips the others."""
    warehouse = Warehouse(spark, location)
    nodes = warehouse.read(NODES_TABLE)
    metadata = warehouse.notes(NODES_TABLE)

    def read_levels(part: str) -> list[DataFrame]:
        part_nodes = nodes.filter(f"part = '{part}'").drop("part")
        leaves, *internal_levels = (
            part_nodes.filter(f"level = {level}")
            for level in range(metadata["heights"][part])
        )
        return [leaves, *(level.drop("doc_id") for level in internal_levels)]

    trees = warehouse.read(TREES_TABLE)
    return Manifest(
        tuple(metadata["fields"]),
        metadata["group"],
        metadata["fanout"],
        trees,
        read_levels("groups"),
        read_levels("crown"),
    )


def audit_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``state`` ('intact', 'changed', 'missing' or 'added') for documents in either input.

    The manifest's leaves are trusted and not verified against the root. Only ids and digests are shuffled.
    """
    input_digests = _hash_leaves(docs, manifest.fields).withColumnRenamed(
        "digest", "claim"
    )
    state_sql = """CASE WHEN claim IS NULL THEN 'missing' WHEN digest IS NULL THEN 'added'
        WHEN claim = digest THEN 'intact' ELSE 'changed' END AS state"""
    return (
        manifest.groups[0]
        .join(input_digests, "doc_id", "full")
        .selectExpr("doc_id", state_sql)
    )


def _traverse_ancestors(
    leaves: DataFrame, manifest: Manifest, stride: int
) -> DataFrame:
    """Build path segments from the leaves and every ``stride``-th level up to the next such level or a root.

    A segment begins at position ``start`` on level ``floor``; leaf segments accumulate their hash in ``folded``.
    Spark keeps every recursive CTE iteration on disk, so segments share one query and each holds only its own path.
    """
    path_sql = f"IF(parent IS NULL, CAST(array() AS {_PROOF_PATH_TYPE}), path) AS path"
    ends_segment_sql = (
        f"width <= {manifest.fanout} OR (level + 1) % {stride} = 0 AS rests"
    )
    parent_edges = (
        _union_all([leaves, *manifest.groups[1:], *manifest.crown])
        .filter("level = 0 OR parent IS NOT NULL")
        .selectExpr("* EXCEPT (path)", path_sql, ends_segment_sql)
    )
    start_nodes = parent_edges.filter(f"level % {stride} = 0")
    intermediate_nodes = parent_edges.filter(f"level % {stride} > 0")
    return stage(
        leaves.sparkSession.sql(
            _ANCESTOR_PATH_SQL, starts=start_nodes, nodes=intermediate_nodes
        )
    )


def _finish(
    segments: DataFrame, height: int, roots: DataFrame, stride: int
) -> DataFrame:
    """Extend each leaf segment with its end node's completed path, which terminates at a row of ``roots``.

    The few nodes near the root are ancestors of all leaves, which would skew the join. Completing segments top-down
    and passing their full paths to the segments below limits each join key to ``fanout ** stride`` rows.
    """
    folded_sql = f"aggregate(onwards, folded, (digest, step) -> {_PARENT_DIGEST_SQL.format('step', 'digest')}) AS folded"
    completed_paths: list[DataFrame] = []
    for start_level in reversed(range(0, max(height - 1, 1), stride)):
        ancestor_paths = _union_all(
            [
                *completed_paths,
                roots.filter(f"level BETWEEN {start_level} AND {start_level + stride}"),
            ]
        )
        full_paths = (
            segments.filter(f"floor = {start_level}")
            .join(ancestor_paths.withColumnRenamed("path", "onwards"), _NODE_KEY)
            .selectExpr(
                "* EXCEPT (folded, path, onwards)",
                folded_sql,
                "concat(path, onwards) AS path",
            )
        )
        if start_level:
            path_columns = (
                "tree",
                "floor AS level",
                "start AS position",
                "path",
                "subroot",
                "root",
            )
            completed_paths = [stage(full_paths.selectExpr(*path_columns))]
    return full_paths


def build_proofs(
    manifest: Manifest, docs: DataFrame, stride: int = DEFAULT_STRIDE
) -> DataFrame:
    """Build inclusion proofs and check ``docs`` against them, returning one row per manifest leaf.

    ``doc_id``, ``leaf``, ``subroot`` and ``root`` come from the manifest. ``proof`` lists the sibling digests
    ``before`` and ``after`` each node on the path from leaf to root. ``folded_root`` is recomputed from the input
    row and its proof, and ``verified`` is true if it equals the root. Documents missing from ``docs`` have a null
    ``folded_root`` and fail verification; documents missing from the manifest are ignored.
    """
    if stride < 1:
        raise ValueError("a climb must take at least one level")
    input_digests = _hash_leaves(docs, manifest.fields).withColumnRenamed(
        "digest", "folded"
    )
    segments = _traverse_ancestors(
        stage(manifest.groups[0].join(input_digests, "doc_id", "left")),
        manifest,
        stride,
    )

    root_node = manifest.crown[-1].selectExpr(
        *_NODE_KEY,
        f"CAST(array() AS {_PROOF_PATH_TYPE}) AS path",
        "binary(NULL) AS subroot",
        "digest AS root",
    )
    subroots = _finish(
        segments.filter(f"tree = {_TOP_TREE_ID}"),
        len(manifest.crown),
        root_node,
        stride,
    )
    subroot_paths = subroots.selectExpr(
        "doc_id AS tree", "path", "leaf AS subroot", "root"
    )
    group_roots = stage(
        _union_all(manifest.groups)
        .filter("parent IS NULL")
        .select(*_NODE_KEY)
        .join(subroot_paths, "tree")
    )
    return _finish(
        segments.filter(f"tree != {_TOP_TREE_ID}"),
        len(manifest.groups),
        group_roots,
        stride,
    ).selectExpr(
        "doc_id",
        *(
            f"lower(hex({digest_col})) AS {digest_col}"
            for digest_col in ("leaf", "subroot", "root")
        ),
        "transform(path, step -> struct(lower(hex(step.before)) AS before, lower(hex(step.after)) AS after)) AS proof",
        "lower(hex(folded)) AS folded_root",
        "folded <=> root AS verified",
    )


def verify_proofs(
    docs: DataFrame,
    proofs: DataFrame,
    root: str | None,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Return ``doc_id`` and ``verified`` for each document, trusting only ``root``.

    ``proofs`` has ``doc_id`` and ``proof``, as returned by ``build_proofs``. One valid proof is sufficient.
    Verification fails if there is none, or if the root is that of an empty corpus. Each step must consist of complete
    digests; otherwise a text containing the digest of a forged row could be accepted as that row's parent.
    """
    valid_step_sql = " AND ".join(
        f"length(step.{side}) % 64 = 0 AND step.{side} NOT RLIKE '[^0-9a-f]'"
        for side in ("before", "after")
    )
    computed_root_sql = "aggregate(proof, lower(hex(digest)), (below, step) -> sha2(concat(step.before, below, step.after), 256))"
    valid_proof_sql = f"forall(proof, step -> {valid_step_sql}) AND {computed_root_sql} = {literal(root or '')}"
    leaves_with_proofs = _hash_leaves(docs, fields).join(
        proofs.selectExpr("bigint(doc_id) AS doc_id", "proof"), "doc_id", "left"
    )
    return leaves_with_proofs.groupBy("doc_id").agg(
        *exprs(f"coalesce(bool_or({valid_proof_sql}), false) AS verified")
    )
