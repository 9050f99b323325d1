-- Jobs per job_type ranked by count, ties by label (code-point order, null last).
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, job_type COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank, job_type, job_count
FROM (SELECT job_type, CAST(count(*) AS BIGINT) AS job_count FROM job_master GROUP BY job_type)
ORDER BY rank 
