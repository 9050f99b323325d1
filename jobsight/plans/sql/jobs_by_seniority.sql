-- Jobs of the master per job_seniority_level.
SELECT CAST(count(*) AS BIGINT) AS job_count, job_seniority_level FROM job_master GROUP BY job_seniority_level
