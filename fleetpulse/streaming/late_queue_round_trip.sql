WITH judged AS (
    SELECT *,
        count(*) FILTER (
            t_minute + 179999 <= watermark
            AND NOT regexp_matches(concat(dev_id, s_id, v, unit), '[,\r\n]')
        ) OVER (PARTITION BY window_start) AS queued_heartbeats
    FROM streamed_windows
)
SELECT window_start, window_start + 180000 AS window_end,
    count(DISTINCT dev_id) AS open_count, count(DISTINCT dev_id) FILTER (failed) AS fail_count,
    2000::BIGINT AS device_amount,
    open_count / 2000 AS open_rate, fail_count / open_count AS fail_rate, queued_heartbeats
FROM judged
WHERE queued_heartbeats > 0
    OR window_start + 179999 > watermark AND window_start + 180000 < final_watermark
GROUP BY window_start, queued_heartbeats
