-- The search texts that make up at least 0.15% of all searches.
WITH searches AS (
    SELECT DISTINCT request_id, trim(regexp_replace(lower(query_text), ' +', ' ', 'g'), ' ') AS "search"
    FROM search_requests
)
SELECT "search", count(*) AS est_count, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM searches
WHERE "search" != ''
GROUP BY "search"
QUALIFY est_count >= 0.0015::DOUBLE * n_total
