WITH believed AS (
    SELECT dev_id, metric, failed, t_minute,
        greatest(0, max(t) OVER arrived_before) - 10000 AS watermark,
        max(t) OVER () - 10000 AS final_watermark
    FROM streamed
    WHERE t <= arrived_ms + 10000
    WINDOW arrived_before AS (ORDER BY arrived_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, window_start + 180000 AS window_end,
    count(DISTINCT dev_id) AS open_count, count(DISTINCT dev_id) FILTER (failed) AS fail_count,
    2000::BIGINT AS device_amount,
    open_count / 2000 AS open_rate, fail_count / open_count AS fail_rate
FROM (SELECT *, t_minute - unnest([0, 60000, 120000]) AS window_start FROM believed)
WHERE metric = 'alive'
    AND window_start + 179999 > watermark AND window_start + 180000 < final_watermark
GROUP BY window_start
