SELECT dev_id, s_id, metric, v, unit, t, min(arrived_ms) AS first_arrived_ms
FROM streamed
GROUP BY ALL
