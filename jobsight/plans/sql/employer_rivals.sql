-- The 20 employers that advertise most of an employer's titles in the same places. Spelling does not matter.
WITH folded AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(job_cmp_name)), '[\s\x0B\x{85}\pZ]+', ' ', 'g')) AS employer,
           trim(regexp_replace(lower(nfc_normalize(job_title)), '[\s\x0B\x{85}\pZ]+', ' ', 'g')) AS title,
           trim(regexp_replace(lower(nfc_normalize(job_place)), '[\s\x0B\x{85}\pZ]+', ' ', 'g')) AS place
    FROM job_master
), members AS (
    SELECT employer, title, place, count(*) AS jobs FROM folded
    WHERE employer NOT IN ('', 'none') AND title NOT IN ('', 'none') AND place NOT IN ('', 'none')
    GROUP BY ALL
), sizes AS (
    SELECT employer AS rival, CAST(sum(jobs) AS BIGINT) AS rival_jobs FROM members GROUP BY employer
), pairs AS (
    SELECT a.employer, b.employer AS rival, CAST(sum(a.jobs) AS BIGINT) AS contested_jobs
    FROM members a JOIN members b ON a.title = b.title AND a.place = b.place AND a.employer <> b.employer
    GROUP BY ALL
)
SELECT employer, CAST(row_number() OVER (PARTITION BY employer ORDER BY contested_jobs DESC, rival_jobs, rival) AS INTEGER) AS rank,
       rival, contested_jobs, rival_jobs
FROM pairs JOIN sizes USING (rival)
QUALIFY rank <= 20
