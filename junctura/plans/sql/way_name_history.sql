-- The runs of versions in which each edited way kept its name.
WITH states AS (
    SELECT way_id, version_no AS from_version, tstamp AT TIME ZONE 'UTC' AS valid_from,
           CASE WHEN edit_kind != 'delete' THEN list_min([tag.v FOR tag IN tags IF tag.k = 'name']) END AS name
    FROM way_edits
    UNION
    SELECT way_id, 0, NULL, min(v) FILTER (k = 'name') FROM way_tags SEMI JOIN way_edits USING (way_id) GROUP BY way_id
),
runs AS (
    FROM states
    WINDOW life AS (PARTITION BY way_id ORDER BY valid_from IS NOT NULL, from_version)
    QUALIFY row_number() OVER life = 1 OR name IS DISTINCT FROM lag(name) OVER life
)
SELECT way_id, from_version, name, valid_from,
       lead(valid_from) OVER life AS valid_to, lead(from_version) OVER life IS NULL AS is_current
FROM runs
WINDOW life AS (PARTITION BY way_id ORDER BY valid_from IS NOT NULL, from_version)
