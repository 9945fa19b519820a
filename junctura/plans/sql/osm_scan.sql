-- Every incomplete or inconsistent node and way, with a count per fault.
WITH tags AS (SELECT way_id, k, v, count(*) AS copies FROM way_tags GROUP BY ALL),
findings (fault, element_id, n) AS (
    SELECT 'unlocated_node', id, 1 FROM nodes WHERE (abs(geom.x) <= 180 AND abs(geom.y) < 90) IS NOT TRUE
    UNION ALL SELECT 'missing_node', node_id, 1 FROM way_nodes ANTI JOIN nodes ON id = node_id
    UNION ALL SELECT 'short_way', way_id, 1 FROM way_nodes GROUP BY way_id HAVING count(*) = 1
    UNION ALL SELECT 'untagged_way', way_id, 1 FROM way_nodes ANTI JOIN way_tags USING (way_id)
    UNION ALL SELECT 'empty_way', way_id, 1 FROM way_tags ANTI JOIN way_nodes USING (way_id)
    UNION ALL SELECT 'repeated_tag', way_id, copies - 1 FROM tags WHERE copies > 1
    UNION ALL SELECT 'conflicting_tag', way_id, 1 FROM tags GROUP BY way_id, k HAVING count(*) > 1
    UNION ALL SELECT 'null_value', way_id, copies FROM tags WHERE v IS NULL
)
SELECT fault, element_id, sum(n)::BIGINT AS n FROM findings GROUP BY ALL
