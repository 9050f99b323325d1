-- Jobs that fit each saved search's keyword best, by BM25 over the title and description of their latest sighting.
WITH latest AS (
    SELECT *, date_diff('day', CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                    THEN try_cast(trim(date) AS DATE) END, DATE '2022-12-31') AS age,
           regexp_extract_all(lower(nfc_normalize(coalesce(title, '') || ' ' || coalesce(description, ''))),
                              '[\pL\pM\pN+#](?:[^\s\pZ]*[\pL\pM\pN+#])?') AS terms
    FROM postings_staged WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) = 1
), asked AS (
    SELECT search_id, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(keyword)), '[\pL\pM\pN+#](?:[^\s\pZ]*[\pL\pM\pN+#])?'))) AS term
    FROM search_terms
), size AS (
    SELECT count(*) AS jobs, avg(len(terms)) AS mean_length FROM latest
), found AS (
    SELECT job_id, len(terms) AS length, term, len(list_filter(terms, lambda t: t = term)) AS f
    FROM latest JOIN (SELECT DISTINCT term FROM asked) ON list_contains(terms, term)
), weighted AS (
    SELECT job_id, term, ln(1 + (jobs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length)) AS weight
    FROM found JOIN (SELECT term, count(*) AS n FROM found GROUP BY term) USING (term), size
), scored AS (
    SELECT s.search_id, s.max_results, p.job_id, sum(weight) AS score
    FROM weighted JOIN asked USING (term) JOIN search_terms s USING (search_id) JOIN latest p USING (job_id)
    WHERE (s.location IS NULL OR p.location = s.location)
      AND coalesce(list_contains(s.job_types, p.employment_type), false)
      AND (s.levels IS NULL OR coalesce(list_contains(s.levels, p.seniority_level), false))
      AND (s.company_names IS NULL OR coalesce(list_contains(s.company_names, p.company), false))
      AND (s.within_days IS NULL OR p.age BETWEEN 0 AND s.within_days)
    GROUP BY ALL
)
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, job_id) AS INTEGER) AS rank,
       job_id AS job_post_id, score
FROM scored QUALIFY rank <= max_results
