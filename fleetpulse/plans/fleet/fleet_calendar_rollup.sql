WITH periods AS (
    SELECT dev_id, failed, is_first,
        unnest(['hour', 'day', 'all']) AS grain, unnest([t_hour, t_day, NULL]) AS period_start
    FROM (SELECT *, t = min(t) OVER (PARTITION BY dev_id) AS is_first FROM heartbeats)
)
SELECT grain, period_start,
    count(DISTINCT dev_id) AS open_count,
    count(DISTINCT dev_id) FILTER (failed) AS fail_count,
    fail_count / open_count AS fail_rate,
    count(*) AS heartbeats,
    count(*) FILTER (failed) AS faults,
    count(DISTINCT dev_id) FILTER (is_first) AS new_devices
FROM periods
GROUP BY grain, period_start
