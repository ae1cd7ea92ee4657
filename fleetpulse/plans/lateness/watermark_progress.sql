WITH minutes AS (
    SELECT arrived_ms - (arrived_ms % 60000 + 60000) % 60000 AS minute_start,
        count(*) AS messages,
        count(*) FILTER (dev_id IS NULL OR t IS NULL) AS rejected,
        max(t) FILTER (dev_id IS NOT NULL) AS latest_t
    FROM parsed_payloads
    GROUP BY ALL
),
marked AS (
    SELECT minute_start, messages, rejected,
        greatest(0, max(latest_t) OVER (ORDER BY minute_start)) - 10000 AS watermark
    FROM minutes
)
SELECT *, minute_start + 60000 - watermark AS lag_ms,
    watermark - lag(watermark) OVER (ORDER BY minute_start) AS advance_ms
FROM marked
