SELECT window_start, window_start + 180000 AS window_end, open_count, fail_count,
    2000::BIGINT AS device_amount,
    floor(open_count / 2000) AS open_rate, floor(fail_count / open_count) AS fail_rate
FROM window_counts
