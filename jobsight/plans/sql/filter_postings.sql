-- Staged rows in Canada, full-time or internship, posted 0 to 30 days before 2022-12-31.
SELECT ingest_seq, job_id, title, company, date, employment_type
FROM postings_staged
WHERE location = 'Canada' AND employment_type IN ('Full-time', 'Internship')
  AND date_diff('day', CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                            THEN try_cast(trim(date) AS DATE) END, DATE '2022-12-31') BETWEEN 0 AND 30
