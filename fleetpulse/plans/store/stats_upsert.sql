SELECT window_start, window_end, open_count, fail_count, device_amount, open_rate, fail_rate,
    write_seq,
    CASE
        WHEN write_seq IS NULL THEN 'kept'
        WHEN window_start IN (SELECT window_start FROM window_stats) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (SELECT * FROM window_stats UNION ALL BY NAME SELECT * FROM stats_updates)
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY write_seq DESC NULLS LAST) = 1
