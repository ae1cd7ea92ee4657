WITH dated AS (
    SELECT *, arrived_ms - (arrived_ms % 86400000 + 86400000) % 86400000 AS day_start
    FROM device_messages
),
flagged AS (
    SELECT *, count(DISTINCT v) OVER (PARTITION BY day_start, metric, dev_id, t) > 1 AS contradicted
    FROM dated
)
SELECT day_start, metric,
    count(*) AS messages,
    count(DISTINCT dev_id) AS devices,
    count(*) - count(dev_id) AS null_device,
    count(*) - count(t) AS null_time,
    count(*) - count(v) AS null_value,
    count(*) - count(DISTINCT [dev_id, s_id, v, unit, t::VARCHAR]) AS repeats,
    count(DISTINCT t || ' ' || dev_id) FILTER (contradicted) AS conflicts,
    count(*) FILTER (abs(t::HUGEINT - arrived_ms) > 86400000) AS far_off,
    max(length(v))::INTEGER AS longest_value
FROM flagged
GROUP BY day_start, metric
