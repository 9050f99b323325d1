-- Jobs of the master per job_type.
SELECT CAST(count(*) AS BIGINT) AS job_count, job_type FROM job_master GROUP BY job_type
