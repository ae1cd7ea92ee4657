WITH sightings AS (
    SELECT branch, window_start, dev_id, min(arrived_ms) AS first_arrived_ms
    FROM (SELECT *, unnest(if(failed, ['open', 'fail'], ['open'])) AS branch FROM streamed_windows)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY branch, window_start ORDER BY first_arrived_ms, dev_id)
        AS running_count
FROM sightings
