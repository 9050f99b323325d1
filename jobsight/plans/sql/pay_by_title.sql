-- Pay that the jobs' latest descriptions state, by country, title and period. Only the first pay range of a text counts.
WITH latest AS (
    SELECT * FROM postings_staged WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) = 1
), found AS (
    SELECT location, title, regexp_extract(description,
        '(?i)\$[\s\pZ]*((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)(K?)[\s\pZ]*(?:-|–|to)[\s\pZ]*\$?[\s\pZ]*((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)(K?)[\s\pZ]*(?:per|a|/)[\s\pZ]*(year|hour)',
        ['low', 'low_k', 'high', 'high_k', 'period']) AS pay
    FROM latest
)
SELECT location AS job_country, title AS job_title, lower(pay.period) AS period, count(*) AS jobs,
       median(CAST(replace(pay.low, ',', '') AS DOUBLE) * if(pay.low_k = '', 1, 1000)) AS median_low,
       median(CAST(replace(pay.high, ',', '') AS DOUBLE) * if(pay.high_k = '', 1, 1000)) AS median_high
FROM found WHERE pay.period <> ''
GROUP BY ALL
