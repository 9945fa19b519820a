-- The names that share a way with another, grouped by the smallest name they can reach.
WITH RECURSIVE carried AS (SELECT way_id, v AS name FROM way_tags WHERE k IN ('name', 'name_1', 'alt_name') AND v != ''),
links AS (SELECT DISTINCT a.name, b.name AS other FROM carried a JOIN carried b USING (way_id) WHERE a.name != b.name),
reach (name, origin) AS (
    SELECT name, name FROM links
    UNION SELECT other, origin FROM reach JOIN links USING (name) WHERE origin < other
),
members AS (SELECT name, min(origin) AS group_name FROM reach GROUP BY name)
SELECT name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, count(*) AS n_direct
FROM members JOIN links USING (name)
GROUP BY name, group_name
