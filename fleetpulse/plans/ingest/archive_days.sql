-- What the archive holds per event day, however its rows are laid out in files.
SELECT t - (t % 86400000 + 86400000) % 86400000 AS day_start,
       count(*) AS messages,
       count(DISTINCT dev_id) AS devices,
       count(DISTINCT floor(arrived_ms / 3600000)) AS batches,
       min(t) AS min_t,
       max(t) AS max_t
FROM device_messages
GROUP BY 1
