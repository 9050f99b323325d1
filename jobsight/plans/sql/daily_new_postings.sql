-- Per snapshot day: sightings and posting keys first seen that day.
WITH days AS (
    SELECT strptime(left(snapshot_stamp, 8), '%Y%m%d')::DATE AS day, count(*) AS sightings
    FROM postings_staged GROUP BY 1
), firsts AS (
    SELECT strptime(left(min(snapshot_stamp), 8), '%Y%m%d')::DATE AS day
    FROM postings_staged WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT d.day, CAST(d.sightings AS BIGINT) AS sightings,
       CAST((SELECT count(*) FROM firsts f WHERE f.day = d.day) AS BIGINT) AS new_postings
FROM days d
