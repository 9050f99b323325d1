-- Jobs linked by an equal long description or an equal employer-title-place, closed transitively.
WITH RECURSIVE winners AS (
    SELECT job_id AS job_post_id, description FROM postings_staged
    WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) = 1
), jobs AS (
    SELECT m.job_post_id, m.job_cmp_name, m.job_title, m.job_place, w.description
    FROM job_master m JOIN winners w ON w.job_post_id = m.job_post_id
), edges AS (
    SELECT job_post_id, 'd' || description AS k FROM jobs
    WHERE description IS NOT NULL AND length(description) >= 200
    UNION ALL
    SELECT job_post_id, 't' || job_cmp_name || chr(1) || job_title || chr(1) || job_place FROM jobs
    WHERE job_cmp_name IS NOT NULL AND job_title IS NOT NULL AND job_place IS NOT NULL
), adj AS (
    SELECT DISTINCT a.job_post_id AS src, b.job_post_id AS dst FROM edges a JOIN edges b ON a.k = b.k
), reach(src, dst) AS (
    SELECT src, dst FROM adj
    UNION
    SELECT r.src, a.dst FROM reach r JOIN adj a ON a.src = r.dst
), comp AS (
    SELECT src AS job_post_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src
)
SELECT job_post_id, cluster_id, CAST(cluster_size AS BIGINT) AS cluster_size FROM comp WHERE cluster_size >= 2
