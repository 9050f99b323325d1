-- Posting keys whose sightings disagree in a tracked field.
WITH versions AS (
    SELECT job_id, count(*) AS n, max(ingest_seq) AS last_seq
    FROM postings_staged WHERE job_id IS NOT NULL
    GROUP BY job_id, title, company, location, date, employment_type, seniority_level, place, job_function
)
SELECT job_id AS job_post_id, CAST(sum(n) AS BIGINT) AS sightings, CAST(count(*) AS BIGINT) AS versions,
       CAST(max(last_seq) AS BIGINT) AS latest_ingest_seq
FROM versions GROUP BY job_id HAVING count(*) >= 2
