-- The first rule each staged row breaks, null when valid.
SELECT ingest_seq,
       CASE WHEN job_id IS NULL THEN 'null_key'
            WHEN NOT regexp_full_match(job_id, '[0-9]+') THEN 'bad_key'
            WHEN company IS NULL THEN 'null_company'
            WHEN date IS NOT NULL AND NOT coalesce(regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND try_cast(trim(date) AS DATE) IS NOT NULL, false) THEN 'bad_date'
       END AS reason
FROM postings_staged
