-- Exact number of distinct non-null employer texts (the estimate must lie within 5%).
SELECT CAST(count(DISTINCT company) AS DOUBLE) AS estimate FROM postings_staged
