SELECT cmp_id, cmp_name, count(job_post_id) AS job_count
FROM company_master LEFT JOIN job_master ON job_cmp_name = cmp_name
GROUP BY cmp_id, cmp_name
