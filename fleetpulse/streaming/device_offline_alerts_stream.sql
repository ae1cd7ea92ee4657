WITH kept AS (
    SELECT dev_id, t, final_watermark, bool_or(failed) AS failed
    FROM streamed
    WHERE metric = 'alive' AND t >= watermark
    GROUP BY ALL
)
SELECT dev_id, t AS last_t, t + 180000 AS offline_at, failed AS was_faulty
FROM kept
QUALIFY coalesce(lead(t) OVER (PARTITION BY dev_id ORDER BY t) > offline_at, true)
    AND offline_at < final_watermark
