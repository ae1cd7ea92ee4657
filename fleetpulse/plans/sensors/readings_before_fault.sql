WITH latest AS (
    SELECT f.dev_id, f.t,
        max({'t': r.t, 'reading': reading}) FILTER (metric = 'temp') AS heat,
        max({'t': r.t, 'reading': reading}) FILTER (metric = 'vibration') AS shake
    FROM (SELECT DISTINCT dev_id, t FROM heartbeats WHERE failed) f
    LEFT JOIN sensor_readings r ON r.dev_id = f.dev_id AND r.t BETWEEN f.t - 600000 AND f.t
    GROUP BY ALL
)
SELECT dev_id, t, heat.t AS temp_t, heat.reading AS temp_value,
    shake.t AS vibration_t, shake.reading AS vibration_value
FROM latest
