WITH earlier AS (
    SELECT dev_id, window_start + 60000 AS window_start, failed AS was_faulty FROM device_windows
)
SELECT window_start,
    count(failed) AS open_count,
    count(*) FILTER (was_faulty IS NULL) AS came_on,
    count(*) FILTER (failed IS NULL) AS went_off,
    count(*) FILTER (failed AND was_faulty IS NOT TRUE) AS turned_faulty,
    count(*) FILTER (was_faulty AND NOT failed) AS recovered
FROM device_windows FULL JOIN earlier USING (dev_id, window_start)
GROUP BY ALL
