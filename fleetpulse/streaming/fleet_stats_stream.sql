SELECT window_start, window_start + 180000 AS window_end,
    count(DISTINCT dev_id) AS open_count, count(DISTINCT dev_id) FILTER (failed) AS fail_count,
    2000::BIGINT AS device_amount,
    open_count / 2000 AS open_rate, fail_count / open_count AS fail_rate
FROM streamed_windows
WHERE window_start + 179999 > watermark AND window_start + 180000 < final_watermark
GROUP BY window_start
