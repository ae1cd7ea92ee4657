WITH recounted AS (
    SELECT c.*
    FROM window_counts c LEFT JOIN window_stats s USING (window_start)
    WHERE (c.open_count IS DISTINCT FROM s.open_count OR c.fail_count IS DISTINCT FROM s.fail_count)
        AND window_start >= epoch_ms(TIMESTAMP '2025-03-02 23:00:00')
        AND window_start < epoch_ms(TIMESTAMP '2025-03-04 23:58:00')
)
SELECT window_start, window_start + 180000 AS window_end, open_count, fail_count,
    2000::BIGINT AS device_amount,
    open_count / 2000 AS open_rate, fail_count / open_count AS fail_rate, true AS recomputed
FROM recounted
UNION ALL BY NAME
SELECT *, false AS recomputed FROM window_stats ANTI JOIN recounted USING (window_start)
