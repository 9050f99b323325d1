-- The hundred job master rows with the smallest ids.
SELECT * FROM job_master ORDER BY job_id LIMIT 100
