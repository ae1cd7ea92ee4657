SELECT dev_id, window_start, window_start + 180000 AS window_end, failed FROM device_windows
