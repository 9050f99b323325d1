-- Jobs of the master per job_title.
SELECT CAST(count(*) AS BIGINT) AS job_count, job_title FROM job_master GROUP BY job_title
