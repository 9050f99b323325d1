-- Jobs per saved-search keyword and calendar month of posting.
WITH dated AS (
    SELECT job_title, CASE WHEN regexp_full_match(trim(job_date_posted), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                           THEN try_cast(trim(job_date_posted) AS DATE) END AS d
    FROM job_master
)
SELECT s.search_id, CAST(year(j.d) AS INTEGER) AS year, CAST(month(j.d) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS jobs
FROM dated j JOIN search_terms s ON contains(lower(j.job_title), lower(trim(s.keyword)))
WHERE j.d IS NOT NULL
GROUP BY ALL
