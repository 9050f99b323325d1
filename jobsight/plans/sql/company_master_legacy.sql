-- One run of the legacy company job: one row per staged row in load order.
SELECT CAST(row_number() OVER (ORDER BY ingest_seq) AS BIGINT) AS cmp_id,
       company AS cmp_name,
       CAST(NULL AS VARCHAR) AS cmp_ceo_name,
       CAST(NULL AS VARCHAR) AS cmp_head_office,
       CAST(NULL AS VARCHAR) AS cmp_current_openings,
       CAST(NULL AS VARCHAR) AS cmp_date_created,
       CAST(NULL AS VARCHAR) AS cmp_user_created
FROM postings_staged
