-- Per employer: rows, rows with a description, and description length extremes and total.
SELECT company, CAST(count(*) AS BIGINT) AS rows, CAST(count(description) AS BIGINT) AS with_description,
       CAST(min(length(description)) AS INTEGER) AS min_length, CAST(max(length(description)) AS INTEGER) AS max_length,
       CAST(coalesce(sum(length(description)), 0) AS BIGINT) AS total_length
FROM postings_staged GROUP BY company
