-- Every street name after the rewrite rules, applied one at a time.
WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY rule_no) AS step, str, replacement FROM name_rules WHERE rule_set = 'rewrite'
),
progress (raw_name, done, current, n_applied) AS (
    SELECT DISTINCT v, 0, v, 0 FROM way_tags WHERE k IN ('name', 'name_1', 'alt_name') AND v != ''
    UNION ALL
    SELECT raw_name, done + 1,
           CASE WHEN hit > 0 THEN left(current, hit - 1) || replacement || substr(current, hit + length(str)) ELSE current END,
           n_applied + (hit > 0)::INTEGER
    FROM (
        SELECT *, CASE WHEN contains(lower(raw_name), lower(str)) THEN instr(current, str) ELSE 0 END AS hit
        FROM progress JOIN rules ON step = done + 1
    )
)
SELECT raw_name, trim(current, ' ') AS rewritten, n_applied FROM progress WHERE done = (SELECT count(*) FROM rules)
