-- Jobs per employer and month of year, years merged.
SELECT CAST(count(*) AS BIGINT) AS month_posting, CAST(m AS INTEGER) AS month, job_cmp_name
FROM (SELECT job_cmp_name,
             month(CASE WHEN regexp_full_match(trim(job_date_posted), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        THEN try_cast(trim(job_date_posted) AS DATE) END) AS m
      FROM job_master)
GROUP BY job_cmp_name, m
