-- Groups of staged rows equal in the scraped fields and snapshot stamp.
SELECT CAST(min(ingest_seq) AS BIGINT) AS first_ingest_seq, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads
FROM postings_staged
GROUP BY job_id, title, company, location, date, link, description, employment_type, seniority_level,
         place, job_function, snapshot_stamp
HAVING count(*) >= 2
