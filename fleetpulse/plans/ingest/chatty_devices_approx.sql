SELECT arrived_ms - (arrived_ms % 3600000 + 3600000) % 3600000 AS hour_start, dev_id,
    (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_messages,
    count(*) AS messages_estimate
FROM device_messages
WHERE dev_id IS NOT NULL
GROUP BY hour_start, dev_id
QUALIFY messages_estimate * 50 >= hour_messages
