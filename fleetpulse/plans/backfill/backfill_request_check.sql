WITH texts AS (
    SELECT DISTINCT unnest([start_text, end_text]) AS typed FROM backfill_requests
),
times AS (
    -- A text is exact if printing its time gives the text back.
    SELECT typed, epoch_ms(moment) AS ms
    FROM (SELECT typed, try_strptime(typed, '%Y-%m-%d %H:%M:%S') AS moment FROM texts)
    WHERE isfinite(moment) AND strftime(moment, '%Y-%m-%d %H:%M:%S') = typed
),
judged AS (
    SELECT request_id,
        CASE
            WHEN s.ms IS NULL OR e.ms IS NULL THEN 'bad_argument'
            WHEN e.ms <= s.ms THEN 'empty_range'
            ELSE 'ok'
        END AS status,
        s.ms AS start_ms, e.ms AS end_ms
    FROM backfill_requests
    LEFT JOIN times s ON s.typed = start_text
    LEFT JOIN times e ON e.typed = end_text
)
SELECT *,
    CASE WHEN status = 'ok' THEN (
        SELECT count(*) FROM window_stats WHERE window_start >= start_ms AND window_start < end_ms
    ) END AS stored_windows,
    CASE WHEN status = 'ok' THEN (
        SELECT count(*) FROM uploaded WHERE t >= start_ms AND t < end_ms
    ) END AS late_messages
FROM judged
