-- Jobs per job_place ranked by count, ties by label (code-point order, null last), top 20.
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, job_place COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank, job_place, job_count
FROM (SELECT job_place, CAST(count(*) AS BIGINT) AS job_count FROM job_master GROUP BY job_place)
ORDER BY rank LIMIT 20
