-- Jobs for every pair of occurring type and occurring level, zeros included.
WITH types AS (SELECT DISTINCT job_type FROM job_master),
     levels AS (SELECT DISTINCT job_seniority_level FROM job_master),
     pairs AS (SELECT job_type, job_seniority_level, count(*) AS n FROM job_master GROUP BY ALL)
SELECT t.job_type, l.job_seniority_level, CAST(coalesce(p.n, 0) AS BIGINT) AS job_count
FROM types t CROSS JOIN levels l
LEFT JOIN pairs p ON p.job_type = t.job_type AND p.job_seniority_level = l.job_seniority_level
