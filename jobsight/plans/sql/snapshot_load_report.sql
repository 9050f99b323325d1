-- Per snapshot: time, rows, loads, first load and load delay.
WITH per_snap AS (
    SELECT snapshot_stamp, count(*) AS rows, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at
    FROM postings_staged GROUP BY snapshot_stamp
), timed AS (
    SELECT *, strptime(snapshot_stamp, '%Y%m%d_%H%M%S%f')::TIMESTAMP AS snapshot_time FROM per_snap
)
SELECT snapshot_stamp, snapshot_time, CAST(rows AS BIGINT) AS rows, CAST(loads AS BIGINT) AS loads,
       first_loaded_at,
       CAST(floor((epoch_us(first_loaded_at::TIMESTAMP) - epoch_us(snapshot_time)) / 1000000) AS BIGINT) AS delay_seconds,
       floor((epoch_us(first_loaded_at::TIMESTAMP) - epoch_us(snapshot_time)) / 1000000) > 86400 AS late
FROM timed
