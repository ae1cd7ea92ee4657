WITH numbered AS (
    SELECT *,
        count(*) FILTER (NOT previous_failed OR t - previous_t > 180000)
            OVER (PARTITION BY dev_id ORDER BY t) AS episode,
        next_t - t <= 180000 AND NOT next_failed AS recovers
    FROM instants
    WHERE failed
)
SELECT dev_id, min(t) AS start_t, max(t) AS last_t, count(*) AS instants,
    if(bool_or(recovers), 'recovered', 'went_silent') AS outcome,
    max(next_t) FILTER (recovers) AS recovered_t
FROM numbered
GROUP BY dev_id, episode
