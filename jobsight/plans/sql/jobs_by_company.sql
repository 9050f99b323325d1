-- Jobs of the master per job_cmp_name.
SELECT CAST(count(*) AS BIGINT) AS job_count, job_cmp_name FROM job_master GROUP BY job_cmp_name
