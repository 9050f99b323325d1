-- Rows of the company master.
SELECT CAST(count(*) AS BIGINT) AS total_companies FROM company_master
