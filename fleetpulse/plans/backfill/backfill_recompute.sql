SELECT window_start, window_start + 180000 AS window_end, open_count, fail_count,
    2000::BIGINT AS device_amount,
    open_count / 2000 AS open_rate, fail_count / open_count AS fail_rate, true AS recomputed
FROM recounted_windows
UNION ALL BY NAME
SELECT *, false AS recomputed FROM window_stats ANTI JOIN recounted_windows USING (window_start)
