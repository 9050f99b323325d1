-- Rows of the job master.
SELECT CAST(count(*) AS BIGINT) AS total_jobs FROM job_master
