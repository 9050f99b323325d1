-- Staged rows whose key occurs once (inserts) and rows whose key repeats (updates).
WITH counted AS (
    SELECT count(*) OVER (PARTITION BY job_id) AS n FROM postings_staged WHERE job_id IS NOT NULL
)
SELECT CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS updates
FROM counted
