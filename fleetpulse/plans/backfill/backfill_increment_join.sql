SELECT t, new_open, new_fail,
    window_start, window_end, open_count, fail_count, device_amount, open_rate, fail_rate
FROM (SELECT t, count(*) AS new_open, count(*) FILTER (failed) AS new_fail FROM uploaded GROUP BY t)
LEFT JOIN window_stats ON t >= window_start AND t < window_end
