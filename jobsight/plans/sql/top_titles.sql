-- Jobs per job_title ranked by count, ties by label (code-point order, null last), top 20.
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, job_title COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank, job_title, job_count
FROM (SELECT job_title, CAST(count(*) AS BIGINT) AS job_count FROM job_master GROUP BY job_title)
ORDER BY rank LIMIT 20
