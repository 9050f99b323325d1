-- Jobs per place and title, with the title's share of the place's jobs.
WITH pairs AS (SELECT job_place, job_title, count(*) AS jobs FROM job_master GROUP BY job_place, job_title)
SELECT job_place, job_title, CAST(jobs AS BIGINT) AS jobs,
       CAST(sum(jobs) OVER (PARTITION BY job_place) AS BIGINT) AS place_jobs,
       CAST(jobs AS DOUBLE) / sum(jobs) OVER (PARTITION BY job_place) AS share
FROM pairs
