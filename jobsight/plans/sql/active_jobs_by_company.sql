-- All and active jobs per employer.
SELECT job_cmp_name, CAST(count(*) AS BIGINT) AS jobs,
       CAST(count(*) FILTER (WHERE job_active_flag = 'Y') AS BIGINT) AS active_jobs
FROM job_master GROUP BY job_cmp_name
