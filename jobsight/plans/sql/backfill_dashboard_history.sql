WITH loads AS (
  SELECT ingest_seq, job_id, company, date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS loaded FROM postings_staged
),
days AS (
  SELECT CAST(unnest(generate_series(min(loaded), max(loaded), INTERVAL 1 DAY)) AS DATE) AS day FROM loads
),
known AS (
  SELECT day, max_by(coalesce(date, ''), ingest_seq) AS date
  FROM days JOIN loads ON loaded <= day WHERE job_id IS NOT NULL GROUP BY day, job_id
),
jobs AS (
  SELECT day, CASE WHEN regexp_matches(trim(date, ' '), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(trim(date, ' ') AS DATE) END AS posted FROM known
),
job_totals AS (
  SELECT day, count(*) AS total_jobs, count(*) FILTER (month(posted) = 4) AS jobs_in_month,
    count(*) FILTER (posted IS NULL OR day - posted < 90) AS active_jobs
  FROM jobs GROUP BY day
),
company_totals AS (
  SELECT day, count(DISTINCT company) AS total_companies FROM days JOIN loads ON loaded <= day GROUP BY day
)
SELECT day, coalesce(total_companies, 0) AS total_companies, coalesce(total_jobs, 0) AS total_jobs,
  coalesce(jobs_in_month, 0) AS jobs_in_month, coalesce(active_jobs, 0) AS active_jobs
FROM days LEFT JOIN job_totals USING (day) LEFT JOIN company_totals USING (day)
