-- Jobs whose titles two or more saved-search keywords match.
SELECT j.job_post_id, CAST(count(*) AS BIGINT) AS searches
FROM job_master j JOIN search_terms s ON contains(lower(j.job_title), lower(trim(s.keyword)))
GROUP BY j.job_post_id HAVING count(*) >= 2
