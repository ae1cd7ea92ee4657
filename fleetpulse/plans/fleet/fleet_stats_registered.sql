WITH series AS (
    SELECT unnest(range(
        epoch_ms(TIMESTAMP '2025-03-03 00:00:00'), epoch_ms(TIMESTAMP '2025-03-05 01:00:00'), 60000
    )) AS window_start
),
in_service AS (
    SELECT window_start, dev_id
    FROM series LEFT JOIN devices
        ON coalesce(commissioned_ms <= window_start, true) AND coalesce(window_start < retired_ms, true)
)
SELECT window_start,
    count(failed) AS open_count,
    count(*) FILTER (failed) AS fail_count,
    count(dev_id) AS device_amount,
    open_count / nullif(device_amount, 0) AS open_rate,
    fail_count / nullif(open_count, 0) AS fail_rate
FROM in_service LEFT JOIN device_windows USING (window_start, dev_id)
GROUP BY window_start
