-- Job master as of 2022-12-31: latest sighting per non-null key, id = position among all staged rows.
WITH positioned AS (
    SELECT *, row_number() OVER (ORDER BY ingest_seq) AS position FROM postings_staged
), winners AS (
    SELECT * FROM positioned
    WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) = 1
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_cast(trim(date) AS DATE) END AS pdate
    FROM winners
)
SELECT CAST(position AS BIGINT) AS job_id,
       job_id AS job_post_id,
       company AS job_cmp_name,
       title AS job_title,
       location AS job_country,
       place AS job_place,
       coalesce(seniority_level, 'Others') AS job_seniority_level,
       coalesce(job_function, 'Others') AS job_function,
       link AS job_apply_link,
       date AS job_date_posted,
       coalesce(employment_type, 'Others') AS job_type,
       DATE '2022-12-31' AS "current_date",
       CAST(date_diff('day', pdate, DATE '2022-12-31') AS INTEGER) AS job_total_days,
       CASE WHEN date_diff('day', pdate, DATE '2022-12-31') >= 90 THEN 'N' ELSE 'Y' END AS job_active_flag
FROM parsed
