SELECT dev_id, s_id, metric, unit, window_start, count(*) AS readings,
    min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM (
    SELECT *, t_minute - unnest([0, 60000, 120000]) AS window_start
    FROM (SELECT DISTINCT * EXCLUDE (arrived_ms) FROM sensor_readings)
)
GROUP BY ALL
