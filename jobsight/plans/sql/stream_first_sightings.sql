-- Each posting key's first staged row.
SELECT job_id AS job_post_id, ingest_seq, snapshot_stamp, loaded_at
FROM postings_staged WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq) = 1
