WITH added AS (
    SELECT window_start, window_end, device_amount,
        coalesce(open_count, 0) AS stored_open, coalesce(fail_count, 0) AS stored_fail,
        count(DISTINCT dev_id) AS added_open, count(DISTINCT dev_id) FILTER (failed) AS added_fail
    FROM window_stats LEFT JOIN uploaded ON t >= window_start AND t < window_end
    WHERE window_start >= epoch_ms(TIMESTAMP '2025-03-04 02:00:00')
        AND window_start < epoch_ms(TIMESTAMP '2025-03-04 12:00:00')
    GROUP BY ALL
)
SELECT window_start, window_end,
    stored_open + added_open AS open_count, stored_fail + added_fail AS fail_count, device_amount,
    open_count / nullif(device_amount, 0) AS open_rate,
    fail_count / nullif(open_count, 0) AS fail_rate,
    added_open, added_fail
FROM added
