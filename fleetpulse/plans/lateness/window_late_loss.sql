WITH judged AS (
    SELECT *, window_start + 179999 > clock - 10000 AS on_time
    FROM (SELECT *, t_minute - unnest([0, 60000, 120000]) AS window_start FROM clocked_heartbeats)
)
SELECT window_start,
    count(DISTINCT dev_id) AS open_count,
    count(DISTINCT dev_id) FILTER (failed) AS fail_count,
    count(DISTINCT dev_id) FILTER (on_time) AS on_time_open,
    count(DISTINCT dev_id) FILTER (on_time AND failed) AS on_time_fail,
    count(*) FILTER (NOT on_time) AS missed_heartbeats
FROM judged
GROUP BY ALL
