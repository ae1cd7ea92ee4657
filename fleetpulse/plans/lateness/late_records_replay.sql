SELECT dev_id, s_id, v, t, arrived_ms, clock - 10000 AS watermark,
    (t_minute + 59999 <= watermark)::INTEGER
        + (t_minute + 119999 <= watermark)::INTEGER
        + (t_minute + 179999 <= watermark)::INTEGER AS windows_missed,
    windows_missed = 3 AS late
FROM clocked_heartbeats
WHERE windows_missed > 0
