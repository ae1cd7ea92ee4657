WITH shaped AS (
    SELECT dev_id, t, failed,
        unnest([60000, 900000, 3600000, 10800000, 86400000])::BIGINT AS size_ms,
        unnest([60000, 300000, 60000, 3600000, 3600000])::BIGINT AS slide_ms
    FROM heartbeats
),
windowed AS (
    SELECT *,
        t - (t % slide_ms + slide_ms) % slide_ms - unnest(range(0, size_ms, slide_ms)) AS window_start
    FROM shaped
)
SELECT size_ms, slide_ms, window_start,
    count(DISTINCT dev_id) AS open_count,
    count(DISTINCT dev_id) FILTER (failed) AS fail_count,
    open_count / 2000 AS open_rate, fail_count / open_count AS fail_rate
FROM windowed
GROUP BY size_ms, slide_ms, window_start
