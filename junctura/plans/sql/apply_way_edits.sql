-- A summary of every way after its edits.
WITH latest AS (FROM way_edits QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version_no DESC) = 1),
alive AS (FROM latest WHERE edit_kind != 'delete'),
members AS (
    SELECT way_id, node_id, sequence_id FROM way_nodes ANTI JOIN latest USING (way_id)
    UNION SELECT way_id, node_id, sequence_id FROM way_edit_nodes SEMI JOIN alive USING (way_id, version_no)
),
tag_rows AS (
    SELECT way_id, k, v FROM way_tags ANTI JOIN latest USING (way_id)
    UNION SELECT way_id, unnest(tags, recursive := true) FROM alive
),
ends AS (
    SELECT way_id, count(*) AS n, arg_min(node_id, sequence_id) AS first_node, arg_max(node_id, sequence_id) AS last_node
    FROM members GROUP BY way_id
),
tagging AS (SELECT way_id, count(*) AS n, min(v) FILTER (k = 'name') AS name FROM tag_rows GROUP BY way_id)
SELECT way_id, version_no, coalesce(ends.n, 0) AS n_members, first_node, last_node, coalesce(tagging.n, 0) AS n_tags, name
FROM ends FULL JOIN tagging USING (way_id) LEFT JOIN latest USING (way_id)
