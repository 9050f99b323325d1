-- Staged sightings per non-null posting key.
SELECT job_id AS job_post_id, CAST(count(*) AS BIGINT) AS count_records
FROM postings_staged WHERE job_id IS NOT NULL GROUP BY job_id
