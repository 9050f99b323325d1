-- The seven job-count summaries as one long table.
SELECT 'jobs_by_company' AS summary, job_cmp_name AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS job_count FROM job_master GROUP BY job_cmp_name
UNION ALL SELECT 'jobs_by_place', job_place, NULL, count(*) FROM job_master GROUP BY job_place
UNION ALL SELECT 'jobs_by_title', job_title, NULL, count(*) FROM job_master GROUP BY job_title
UNION ALL SELECT 'jobs_by_type', job_type, NULL, count(*) FROM job_master GROUP BY job_type
UNION ALL SELECT 'jobs_by_seniority', job_seniority_level, NULL, count(*) FROM job_master GROUP BY job_seniority_level
UNION ALL SELECT 'jobs_by_type_and_place', job_type, job_place, count(*) FROM job_master GROUP BY job_type, job_place
UNION ALL SELECT 'jobs_by_type_and_seniority', job_type, job_seniority_level, count(*) FROM job_master GROUP BY job_type, job_seniority_level
