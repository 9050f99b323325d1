-- One row per distinct non-null company text, numbered by its first ingest_seq.
SELECT CAST(row_number() OVER (ORDER BY min(ingest_seq)) AS BIGINT) AS cmp_id,
       company AS cmp_name,
       CAST(NULL AS VARCHAR) AS cmp_ceo_name,
       CAST(NULL AS VARCHAR) AS cmp_head_office,
       CAST(NULL AS VARCHAR) AS cmp_current_openings,
       CAST(NULL AS VARCHAR) AS cmp_date_created,
       CAST(NULL AS VARCHAR) AS cmp_user_created
FROM postings_staged
WHERE company IS NOT NULL
GROUP BY company
