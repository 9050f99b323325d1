-- Jobs per job_seniority_level ranked by count, ties by label (code-point order, null last).
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, job_seniority_level COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank, job_seniority_level, job_count
FROM (SELECT job_seniority_level, CAST(count(*) AS BIGINT) AS job_count FROM job_master GROUP BY job_seniority_level)
ORDER BY rank 
