-- Placeholder seniority levels mapped to 'Others'.
SELECT job_post_id,
       CASE WHEN job_seniority_level IN ('not_set', 'n/a', 'N/A', 'userid_not_set', ' ') THEN 'Others'
            ELSE job_seniority_level END AS job_seniority_level
FROM job_master
