WITH counts AS (
    SELECT site, window_start, count(*) AS open_count, count(*) FILTER (failed) AS fail_count
    FROM device_windows LEFT JOIN devices USING (dev_id)
    GROUP BY ALL
)
SELECT *, open_count / device_amount AS open_rate, fail_count / open_count AS fail_rate
FROM counts LEFT JOIN (SELECT site, count(*) AS device_amount FROM devices GROUP BY ALL) USING (site)
