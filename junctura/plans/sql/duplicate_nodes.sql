-- The nodes that share their exact position with another, and the one to keep.
SELECT id AS node_id,
       min(id) OVER spot AS keep_id,
       count(*) OVER spot AS group_size,
       (SELECT count(DISTINCT way_id) FROM way_nodes WHERE way_nodes.node_id = nodes.id) AS n_ways
FROM nodes
WHERE abs(geom.x) <= 180 AND abs(geom.y) < 90
WINDOW spot AS (PARTITION BY geom.x, geom.y)
QUALIFY group_size > 1
