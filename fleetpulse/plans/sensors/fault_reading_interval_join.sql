SELECT f.dev_id, f.t, metric,
    count(reading) AS readings, min(reading) AS min_value, max(reading) AS max_value
FROM (SELECT DISTINCT dev_id, t FROM heartbeats WHERE failed) f
LEFT JOIN sensor_readings r ON r.dev_id = f.dev_id AND r.t BETWEEN f.t - 30000 AND f.t + 30000
GROUP BY ALL
