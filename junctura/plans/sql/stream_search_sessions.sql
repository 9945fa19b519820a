-- Each device's sessions once all requests have arrived.
WITH requests AS (
    SELECT DISTINCT request_id, device_id, requested_at AT TIME ZONE 'UTC' AS moment, picked_node_id
    FROM search_requests WHERE device_id IS NOT NULL
),
pauses AS (SELECT *, moment - lag(moment) OVER (PARTITION BY device_id ORDER BY moment) AS pause FROM requests),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY device_id ORDER BY moment) AS session_no
    FROM pauses
)
SELECT device_id, min(moment) AS started_at, max(moment) AS ended_at,
       count(*) AS n_requests, count(picked_node_id) AS n_picked
FROM numbered
GROUP BY device_id, session_no
