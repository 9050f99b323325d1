-- Groups of two or more jobs with the same non-null employer, title and place.
SELECT job_cmp_name, job_title, job_place, CAST(count(*) AS BIGINT) AS jobs,
       min(job_post_id COLLATE "C") AS first_job_post_id, max(job_post_id COLLATE "C") AS last_job_post_id
FROM job_master
WHERE job_cmp_name IS NOT NULL AND job_title IS NOT NULL AND job_place IS NOT NULL
GROUP BY job_cmp_name, job_title, job_place HAVING count(*) >= 2
