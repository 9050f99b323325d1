-- Jobs per employer and calendar month.
SELECT CAST(count(*) AS BIGINT) AS month_posting, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, job_cmp_name
FROM (SELECT job_cmp_name,
             CASE WHEN regexp_full_match(trim(job_date_posted), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN try_cast(trim(job_date_posted) AS DATE) END AS d
      FROM job_master)
GROUP BY job_cmp_name, year(d), month(d)
