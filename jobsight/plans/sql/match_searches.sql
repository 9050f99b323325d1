-- Every (saved search, staged row) pair meeting all of the search's conditions as of 2022-12-31.
WITH aged AS (
    SELECT *, date_diff('day', CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                    THEN try_cast(trim(date) AS DATE) END, DATE '2022-12-31') AS age
    FROM postings_staged
)
SELECT s.search_id, p.ingest_seq
FROM aged p JOIN search_terms s ON contains(lower(p.title), lower(trim(s.keyword)))
WHERE (s.location IS NULL OR p.location = s.location)
  AND coalesce(list_contains(s.job_types, p.employment_type), false)
  AND (s.levels IS NULL OR coalesce(list_contains(s.levels, p.seniority_level), false))
  AND (s.company_names IS NULL OR coalesce(list_contains(s.company_names, p.company), false))
  AND (s.within_days IS NULL OR p.age BETWEEN 0 AND s.within_days)
