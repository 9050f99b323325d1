-- Jobs whose parsed posting date falls in April of any year.
SELECT CAST(count(*) AS BIGINT) AS jobs FROM job_master
WHERE month(CASE WHEN regexp_full_match(trim(job_date_posted), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_cast(trim(job_date_posted) AS DATE) END) = 4
