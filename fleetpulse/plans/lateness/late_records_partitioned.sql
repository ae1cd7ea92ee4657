WITH partition_clocks AS (
    SELECT DISTINCT topic_partition, arrived_ms,
        max(t) OVER (PARTITION BY topic_partition ORDER BY arrived_ms) AS clock
    FROM streamed
),
askers AS (
    SELECT *, unnest((SELECT list(DISTINCT topic_partition) FROM topic_messages)) AS asked
    FROM streamed
    WHERE metric = 'alive'
),
judged AS (
    SELECT a.topic_partition, msg_offset, dev_id, t, t_minute,
        min(greatest(clock, 0)) - 10000 AS watermark
    FROM askers a
    ASOF LEFT JOIN partition_clocks c ON c.topic_partition = asked AND c.arrived_ms < a.arrived_ms
    GROUP BY ALL
)
SELECT * EXCLUDE (t_minute) FROM judged WHERE t_minute + 179999 <= watermark
