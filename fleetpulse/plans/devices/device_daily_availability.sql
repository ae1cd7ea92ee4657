SELECT dev_id, window_start - (window_start % 86400000 + 86400000) % 86400000 AS day_start,
    count(*) AS on_windows, count(*) FILTER (failed) AS fault_windows,
    on_windows / 1440 AS on_share, (on_windows - fault_windows) / 1440 AS availability
FROM device_windows
GROUP BY 1, 2
