-- Per scraped column: rows, nulls, blanks, missing-value tokens, distinct texts and unparseable dates.
WITH long AS (
    SELECT unnest(['job_id', 'title', 'company', 'location', 'date', 'link', 'description',
                   'employment_type', 'seniority_level', 'place', 'job_function']) AS column_name,
           unnest([job_id, title, company, location, date, link, description,
                   employment_type, seniority_level, place, job_function]) AS value
    FROM postings_staged
)
SELECT column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(value, '[\s\x{0B}\x{85}\p{Z}]*')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                                            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                                            'n/a', 'nan', 'null')) AS BIGINT) AS na_tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(count(*) FILTER (WHERE column_name = 'date' AND value IS NOT NULL
            AND NOT coalesce(regexp_full_match(trim(value), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                             AND try_cast(trim(value) AS DATE) IS NOT NULL, false)) AS BIGINT) AS bad_dates
FROM long GROUP BY column_name
