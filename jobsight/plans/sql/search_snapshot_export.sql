-- The newest matches of each saved search as read back from their CSV snapshot files.
WITH aged AS (
    SELECT *, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_cast(trim(date) AS DATE) END AS pdate
    FROM postings_staged
), matched AS (
    SELECT s.search_id, s.max_results, p.ingest_seq, p.pdate
    FROM aged p JOIN search_terms s ON contains(lower(p.title), lower(trim(s.keyword)))
    WHERE (s.location IS NULL OR p.location = s.location)
      AND coalesce(list_contains(s.job_types, p.employment_type), false)
      AND (s.levels IS NULL OR coalesce(list_contains(s.levels, p.seniority_level), false))
      AND (s.company_names IS NULL OR coalesce(list_contains(s.company_names, p.company), false))
      AND (s.within_days IS NULL OR date_diff('day', p.pdate, DATE '2022-12-31') BETWEEN 0 AND s.within_days)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY pdate DESC NULLS LAST, ingest_seq DESC) AS rank
    FROM matched
)
SELECT r.search_id,
       CASE WHEN p.job_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.job_id END AS job_id,
       CASE WHEN p.title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.title END AS title,
       CASE WHEN p.company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.company END AS company,
       CASE WHEN p.location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.location END AS location,
       CASE WHEN p.date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.date END AS date,
       CASE WHEN p.link IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.link END AS link,
       CASE WHEN p.description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.description END AS description,
       CASE WHEN p.employment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.employment_type END AS employment_type,
       CASE WHEN p.seniority_level IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.seniority_level END AS seniority_level,
       CASE WHEN p.place IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.place END AS place,
       CASE WHEN p.job_function IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p.job_function END AS job_function
FROM ranked r JOIN postings_staged p ON p.ingest_seq = r.ingest_seq
WHERE r.rank <= r.max_results
