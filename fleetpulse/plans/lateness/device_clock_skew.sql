SELECT dev_id,
    count(*) AS messages,
    list_sort(list(t - arrived_ms))[(messages + 1) // 2] AS median_offset_ms,
    max(t - arrived_ms) AS max_offset_ms,
    count(*) FILTER (t - arrived_ms > 10000) AS ahead_messages,
    CASE
        WHEN median_offset_ms > 10000 THEN 'ahead'
        WHEN median_offset_ms < -10000 THEN 'behind'
        ELSE 'ok'
    END AS verdict
FROM archived
GROUP BY dev_id
