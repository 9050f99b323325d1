-- Jobs per age band, all six bands.
WITH bands AS (SELECT * FROM (VALUES ('unknown'), ('future'), ('0-7'), ('8-30'), ('31-89'), ('90+')) AS b(bucket)),
     banded AS (
        SELECT CASE WHEN job_total_days IS NULL THEN 'unknown'
                    WHEN job_total_days < 0 THEN 'future'
                    WHEN job_total_days <= 7 THEN '0-7'
                    WHEN job_total_days <= 30 THEN '8-30'
                    WHEN job_total_days <= 89 THEN '31-89'
                    ELSE '90+' END AS bucket
        FROM job_master)
SELECT b.bucket, CAST(count(x.bucket) AS BIGINT) AS jobs
FROM bands b LEFT JOIN banded x ON x.bucket = b.bucket GROUP BY b.bucket
