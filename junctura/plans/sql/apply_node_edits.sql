-- The nodes after their edits: the greatest version wins, and the stored row wins a tie.
WITH versions AS (
    SELECT id AS node_id, version_no, tstamp, geom, false AS edited, false AS deleted FROM nodes
    UNION ALL SELECT node_id, version_no, tstamp, geom, true, edit_kind = 'delete' FROM node_edits
)
SELECT node_id, version_no, tstamp AT TIME ZONE 'UTC' AS tstamp, geom.x AS lon, geom.y AS lat, edited
FROM versions
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version_no DESC, edited) = 1 AND NOT deleted
