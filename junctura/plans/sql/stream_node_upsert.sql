-- The latest state of every edited node once all edits have arrived.
SELECT node_id, version_no, tstamp AT TIME ZONE 'UTC' AS tstamp, edit_kind = 'delete' AS deleted,
       geom.x AS lon, geom.y AS lat, count(DISTINCT version_no) OVER (PARTITION BY node_id) AS n_versions
FROM node_edits
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version_no DESC) = 1
