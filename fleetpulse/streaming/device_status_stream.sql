WITH latest AS (
    SELECT dev_id, max(t) AS last_t, first(failed ORDER BY t DESC, failed DESC) AS last_failed,
        max(t) FILTER (failed) AS last_fault_t
    FROM streamed
    WHERE metric = 'alive'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN last_fault_t >= (SELECT max(arrived_ms) FROM topic_messages) - 180000 THEN 'faulty'
        WHEN last_t >= (SELECT max(arrived_ms) FROM topic_messages) - 180000 THEN 'on'
        ELSE 'off'
    END AS status
FROM latest
