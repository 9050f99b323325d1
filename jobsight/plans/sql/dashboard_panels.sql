-- Every dashboard figure and ranked list as (panel, rank, label, value).
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(trim(job_date_posted), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_cast(trim(job_date_posted) AS DATE) END AS d
    FROM job_master
), ranked AS (
    SELECT 'top_companies' AS panel, job_cmp_name AS label, count(*) AS value,
           row_number() OVER (ORDER BY count(*) DESC, job_cmp_name COLLATE "C" ASC NULLS LAST) AS rank
    FROM job_master GROUP BY job_cmp_name
    UNION ALL
    SELECT 'top_titles', job_title, count(*), row_number() OVER (ORDER BY count(*) DESC, job_title COLLATE "C" ASC NULLS LAST)
    FROM job_master GROUP BY job_title
    UNION ALL
    SELECT 'top_places', job_place, count(*), row_number() OVER (ORDER BY count(*) DESC, job_place COLLATE "C" ASC NULLS LAST)
    FROM job_master GROUP BY job_place
    UNION ALL
    SELECT 'job_types', job_type, count(*), row_number() OVER (ORDER BY count(*) DESC, job_type COLLATE "C" ASC NULLS LAST)
    FROM job_master GROUP BY job_type
    UNION ALL
    SELECT 'seniority_levels', job_seniority_level, count(*),
           row_number() OVER (ORDER BY count(*) DESC, job_seniority_level COLLATE "C" ASC NULLS LAST)
    FROM job_master GROUP BY job_seniority_level
)
SELECT 'total_companies' AS panel, CAST(1 AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS label,
       CAST((SELECT count(*) FROM company_master) AS BIGINT) AS value
UNION ALL
SELECT 'total_jobs', 1, NULL, (SELECT count(*) FROM job_master)
UNION ALL
SELECT 'jobs_in_month', 1, NULL, (SELECT count(*) FROM dated WHERE month(d) = 4)
UNION ALL
SELECT panel, CAST(rank AS INTEGER), label, CAST(value AS BIGINT) FROM ranked
WHERE panel IN ('job_types', 'seniority_levels') OR rank <= 20
