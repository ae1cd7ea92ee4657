WITH numbered AS (
    SELECT *,
        count(*) FILTER (t - previous_t > 180000) OVER (PARTITION BY dev_id ORDER BY t) AS spell
    FROM instants
)
SELECT dev_id, min(t) AS start_t, max(t) AS last_t,
    count(*) AS instants, count(*) FILTER (failed) AS faulty_instants,
    first(t - previous_t ORDER BY t) AS off_before_ms
FROM numbered
GROUP BY dev_id, spell
