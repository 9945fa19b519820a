-- One row per way with its flags, main name, road class and number of names.
SELECT way_id,
       count(*) FILTER (k = 'highway') > 0 AS is_highway,
       count(*) FILTER (k = 'name') > 0 AS is_named,
       count(*) FILTER (k = 'junction' AND v = 'roundabout') > 0 AS is_roundabout,
       min(v) FILTER (k = 'name') AS name,
       min(v) FILTER (k = 'highway') AS highway,
       count(DISTINCT v) FILTER (k IN ('name', 'name_1', 'alt_name')) AS n_names
FROM way_tags
GROUP BY way_id
