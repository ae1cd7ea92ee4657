SELECT window_start, open_rate, fail_rate, open_count, fail_count, device_amount
FROM window_stats
WHERE window_start >= epoch_ms(TIMESTAMP '2025-02-20 06:30:30')
    AND window_start < epoch_ms(TIMESTAMP '2025-02-27 18:00:00')
