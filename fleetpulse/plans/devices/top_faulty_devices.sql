WITH days AS (
    SELECT dev_id, t_day AS day_start, count(DISTINCT t_minute) AS fault_minutes
    FROM heartbeats
    WHERE failed
    GROUP BY ALL
)
SELECT day_start, site,
    row_number() OVER (PARTITION BY day_start, site ORDER BY fault_minutes DESC, dev_id)::INTEGER
        AS place,
    dev_id, model, fault_minutes
FROM days LEFT JOIN devices USING (dev_id)
QUALIFY place <= 5
