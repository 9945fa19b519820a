-- The nodes with at least two memberships in named highways.
SELECT node_id, count(*) AS n_memberships, count(DISTINCT way_id) AS n_ways
FROM way_nodes
WHERE way_id IN (SELECT way_id FROM way_tags WHERE k IN ('name', 'highway') GROUP BY 1 HAVING count(DISTINCT k) = 2)
GROUP BY node_id
HAVING n_memberships >= 2
