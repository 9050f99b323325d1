-- Jobs of the master per job_type, job_place.
SELECT CAST(count(*) AS BIGINT) AS job_count, job_type, job_place FROM job_master GROUP BY job_type, job_place
