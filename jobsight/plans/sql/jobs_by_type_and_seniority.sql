-- Jobs of the master per job_type, job_seniority_level.
SELECT CAST(count(*) AS BIGINT) AS job_count, job_type, job_seniority_level FROM job_master GROUP BY job_type, job_seniority_level
