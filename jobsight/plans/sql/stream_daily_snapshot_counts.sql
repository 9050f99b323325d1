-- Staged rows per UTC snapshot day, and those loaded more than a day after their snapshot.
SELECT strptime(left(snapshot_stamp, 8), '%Y%m%d')::DATE AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(strptime(snapshot_stamp, '%Y%m%d_%H%M%S%f')) > 86400000000) AS BIGINT) AS late_rows
FROM postings_staged GROUP BY 1
