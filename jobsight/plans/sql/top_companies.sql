-- Jobs per job_cmp_name ranked by count, ties by label (code-point order, null last), top 20.
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, job_cmp_name COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank, job_cmp_name, job_count
FROM (SELECT job_cmp_name, CAST(count(*) AS BIGINT) AS job_count FROM job_master GROUP BY job_cmp_name)
ORDER BY rank LIMIT 20
