-- Normalised employer names with two or more exact spellings.
WITH spellings AS (
    SELECT company, count(*) AS n FROM postings_staged WHERE company IS NOT NULL GROUP BY company
)
SELECT regexp_replace(regexp_replace(lower(nfc_normalize(company)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS norm_name,
       CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM spellings GROUP BY 1 HAVING count(*) >= 2
