WITH judged AS (
    SELECT *,
        coalesce(
            open_count >= 1 AND fail_count >= 0 AND fail_count <= open_count AND device_amount >= 1,
            false
        ) AS sound,
        open_count / device_amount AS true_open_rate,
        fail_count / open_count AS true_fail_rate,
        abs(open_rate - true_open_rate) <= 1e-9
            AND abs(fail_rate - true_fail_rate) <= 1e-9 AS was_right
    FROM window_stats
)
SELECT window_start, window_end, open_count, fail_count, device_amount,
    if(sound, true_open_rate, open_rate) AS open_rate,
    if(sound, true_fail_rate, fail_rate) AS fail_rate,
    CASE WHEN NOT sound THEN 'invalid' WHEN was_right THEN 'ok' ELSE 'repaired' END AS status
FROM judged
