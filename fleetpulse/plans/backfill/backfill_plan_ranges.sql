WITH ranges AS (
    SELECT min(window_start) AS range_start, max(window_start) + 60000 AS range_end,
        count(*) AS affected_windows
    FROM (
        SELECT *, window_start - 60000 * row_number() OVER (ORDER BY window_start) AS run
        FROM (SELECT DISTINCT window_start FROM uploaded_windows)
    )
    GROUP BY run
),
with_stored AS (
    SELECT ranges.*, count(window_start) AS stored_windows
    FROM ranges LEFT JOIN window_stats ON window_start >= range_start AND window_start < range_end
    GROUP BY ALL
)
SELECT with_stored.*, count(*) AS late_heartbeats, count(DISTINCT dev_id) AS devices
FROM with_stored JOIN uploaded ON metric = 'alive' AND t >= range_start AND t < range_end
GROUP BY ALL
