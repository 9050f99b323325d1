-- Versions of each posting key: a new version whenever a tracked field changes from the previous sighting.
WITH ordered AS (
    SELECT job_id, ingest_seq, loaded_at, title, company, location, date, employment_type, seniority_level, place, job_function,
           lag(struct_pack(title, company, location, date, employment_type, seniority_level, place, job_function))
               OVER (PARTITION BY job_id ORDER BY ingest_seq) AS prev,
           struct_pack(title, company, location, date, employment_type, seniority_level, place, job_function) AS cur,
           row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq) AS rn
    FROM postings_staged WHERE job_id IS NOT NULL
), starts AS (
    SELECT * FROM ordered WHERE rn = 1 OR prev IS DISTINCT FROM cur
)
SELECT job_id AS job_post_id,
       CAST(row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq) AS INTEGER) AS version,
       ingest_seq AS first_ingest_seq,
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY job_id ORDER BY ingest_seq) AS valid_to,
       lead(ingest_seq) OVER (PARTITION BY job_id ORDER BY ingest_seq) IS NULL AS is_current,
       title, company, location, date, employment_type, seniority_level, place, job_function
FROM starts
