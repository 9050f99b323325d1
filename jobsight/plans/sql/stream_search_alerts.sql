-- The first sighting of each job that matches a saved search, aged as of the UTC day it was loaded.
WITH aged AS (
    SELECT *, date_diff('day', CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                    THEN try_cast(trim(date) AS DATE) END,
                        DATE '1970-01-01' + CAST(floor(epoch(loaded_at) / 86400) AS INTEGER)) AS age
    FROM postings_staged WHERE job_id IS NOT NULL
)
SELECT s.search_id, p.job_id AS job_post_id, p.ingest_seq, p.title, p.company, p.link, p.loaded_at
FROM aged p JOIN search_terms s ON contains(lower(p.title), lower(trim(s.keyword)))
WHERE (s.location IS NULL OR p.location = s.location)
  AND coalesce(list_contains(s.job_types, p.employment_type), false)
  AND (s.levels IS NULL OR coalesce(list_contains(s.levels, p.seniority_level), false))
  AND (s.company_names IS NULL OR coalesce(list_contains(s.company_names, p.company), false))
  AND (s.within_days IS NULL OR p.age BETWEEN 0 AND s.within_days)
QUALIFY row_number() OVER (PARTITION BY s.search_id, p.job_id ORDER BY p.ingest_seq) = 1
