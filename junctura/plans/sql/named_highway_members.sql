-- The memberships of ways that have both a name and a highway tag.
SELECT way_id, node_id, sequence_id
FROM way_nodes
WHERE way_id IN (SELECT way_id FROM way_tags WHERE k IN ('name', 'highway') GROUP BY 1 HAVING count(DISTINCT k) = 2)
