-- Per posting key: first and last snapshot, distinct snapshots, sightings and days listed.
SELECT job_id AS job_post_id, min(snapshot_stamp) AS first_snapshot, max(snapshot_stamp) AS last_snapshot,
       CAST(count(DISTINCT snapshot_stamp) AS BIGINT) AS snapshots, CAST(count(*) AS BIGINT) AS sightings,
       CAST(date_diff('day', strptime(left(min(snapshot_stamp), 8), '%Y%m%d')::DATE,
                             strptime(left(max(snapshot_stamp), 8), '%Y%m%d')::DATE) AS INTEGER) AS days_listed
FROM postings_staged WHERE job_id IS NOT NULL GROUP BY job_id
