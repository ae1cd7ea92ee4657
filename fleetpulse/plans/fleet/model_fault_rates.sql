SELECT model, firmware,
    count(DISTINCT dev_id) AS registered,
    count(DISTINCT dev_id) FILTER (window_start IS NOT NULL) AS reporting,
    count(DISTINCT dev_id) FILTER (failed) AS faulty,
    count(window_start) AS on_windows,
    count(*) FILTER (failed) AS fault_windows,
    fault_windows / nullif(on_windows, 0) AS fail_rate
FROM devices LEFT JOIN device_windows USING (dev_id)
GROUP BY model, firmware
