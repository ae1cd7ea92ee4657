SELECT window_start,
    CASE
        WHEN s.window_end IS NULL THEN 'missing'
        WHEN c.open_count IS NULL THEN 'unbacked'
        WHEN c.open_count IS DISTINCT FROM s.open_count
            OR c.fail_count IS DISTINCT FROM s.fail_count THEN 'different'
    END AS status,
    coalesce(c.open_count, 0) AS open_count, coalesce(c.fail_count, 0) AS fail_count,
    s.open_count AS stored_open, s.fail_count AS stored_fail
FROM window_counts c FULL JOIN window_stats s USING (window_start)
WHERE status IS NOT NULL
    AND window_start >= epoch_ms(TIMESTAMP '2025-03-02 23:00:00')
    AND window_start < epoch_ms(TIMESTAMP '2025-03-04 23:58:00')
