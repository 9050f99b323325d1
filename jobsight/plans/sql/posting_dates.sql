-- Parsed posting date and employer of every job.
SELECT CASE WHEN regexp_full_match(trim(job_date_posted), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(trim(job_date_posted) AS DATE) END AS date,
       job_cmp_name
FROM job_master
