-- Jobs per employer and calendar month with the previous month's count, gaps included.
WITH dated AS (
    SELECT job_cmp_name,
           date_trunc('month', CASE WHEN regexp_full_match(trim(job_date_posted), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                    THEN try_cast(trim(job_date_posted) AS DATE) END) AS m
    FROM job_master
), counts AS (
    SELECT job_cmp_name, m, count(*) AS jobs FROM dated WHERE m IS NOT NULL GROUP BY job_cmp_name, m
), spans AS (
    SELECT job_cmp_name, min(m) AS lo, max(m) AS hi FROM counts GROUP BY job_cmp_name
), months AS (
    SELECT job_cmp_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM spans
), filled AS (
    SELECT s.job_cmp_name, s.m, coalesce(c.jobs, 0) AS jobs
    FROM months s LEFT JOIN counts c ON c.m = s.m AND c.job_cmp_name IS NOT DISTINCT FROM s.job_cmp_name
)
SELECT job_cmp_name, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(jobs AS BIGINT) AS jobs,
       CAST(coalesce(lag(jobs) OVER (PARTITION BY job_cmp_name ORDER BY m), 0) AS BIGINT) AS prev_jobs,
       CAST(jobs - coalesce(lag(jobs) OVER (PARTITION BY job_cmp_name ORDER BY m), 0) AS BIGINT) AS change
FROM filled
