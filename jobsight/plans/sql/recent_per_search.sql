-- The newest matches of each saved search, up to its result limit.
WITH aged AS (
    SELECT *, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_cast(trim(date) AS DATE) END AS pdate
    FROM postings_staged
), matched AS (
    SELECT s.search_id, s.max_results, p.ingest_seq, p.pdate
    FROM aged p JOIN search_terms s ON contains(lower(p.title), lower(trim(s.keyword)))
    WHERE (s.location IS NULL OR p.location = s.location)
      AND coalesce(list_contains(s.job_types, p.employment_type), false)
      AND (s.levels IS NULL OR coalesce(list_contains(s.levels, p.seniority_level), false))
      AND (s.company_names IS NULL OR coalesce(list_contains(s.company_names, p.company), false))
      AND (s.within_days IS NULL OR date_diff('day', p.pdate, DATE '2022-12-31') BETWEEN 0 AND s.within_days)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY pdate DESC NULLS LAST, ingest_seq DESC) AS rank
    FROM matched
)
SELECT search_id, CAST(rank AS INTEGER) AS rank, ingest_seq, pdate AS date FROM ranked WHERE rank <= max_results
