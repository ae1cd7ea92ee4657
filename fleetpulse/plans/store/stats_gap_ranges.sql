WITH gaps AS (
    SELECT window_start + 60000 AS gap_start,
        lead(window_start) OVER (ORDER BY window_start) AS gap_end
    FROM window_stats
    QUALIFY gap_end > gap_start
)
SELECT gap_start, gap_end, ceil((gap_end - gap_start) / 60000)::BIGINT AS missing_windows,
    count(t) AS heartbeats, count(DISTINCT dev_id) AS devices
FROM gaps LEFT JOIN heartbeats ON t >= gap_start AND t < gap_end + 120000
GROUP BY ALL
