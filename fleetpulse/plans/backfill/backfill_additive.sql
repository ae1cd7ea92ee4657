WITH reports AS (
    SELECT dev_id, t, bool_or(failed) AS failed FROM uploaded GROUP BY ALL
),
added AS (
    SELECT window_stats.*, count(t) AS added_open, count(*) FILTER (failed) AS added_fail
    FROM window_stats LEFT JOIN reports ON t >= window_start AND t < window_end
    GROUP BY ALL
),
raised AS (
    SELECT * REPLACE (
        coalesce(open_count, 0) + added_open AS open_count,
        coalesce(fail_count, 0) + added_fail AS fail_count
    )
    FROM added
    WHERE added_open > 0
)
SELECT * REPLACE (
    open_count / nullif(device_amount, 0) AS open_rate,
    fail_count / nullif(open_count, 0) AS fail_rate
)
FROM raised
UNION ALL
SELECT * FROM added WHERE added_open = 0
