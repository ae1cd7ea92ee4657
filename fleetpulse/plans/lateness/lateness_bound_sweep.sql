WITH bounds AS (
    SELECT [0, 1000, 10000, 30000, 60000, 300000, 3600000]::BIGINT[] AS candidates
),
judged AS (
    SELECT *,
        t_minute + 59999 <= clock - bound_ms AS missed_first,
        t_minute + 179999 <= clock - bound_ms AS missed_last
    FROM (SELECT *, unnest((SELECT candidates FROM bounds)) AS bound_ms FROM clocked_heartbeats)
),
lost AS (
    SELECT bound_ms, dev_id, window_start
    FROM (SELECT *, t_minute - unnest([0, 60000, 120000]) AS window_start FROM judged)
    GROUP BY ALL
    HAVING bool_and(window_start + 179999 <= clock - bound_ms)
),
turned_away AS (
    SELECT bound_ms, count(t) AS heartbeats,
        count(*) FILTER (missed_first AND NOT missed_last) AS partly_late,
        count(*) FILTER (missed_last) AS fully_late
    FROM (SELECT unnest(candidates) AS bound_ms FROM bounds) LEFT JOIN judged USING (bound_ms)
    GROUP BY ALL
)
SELECT turned_away.*, count(dev_id) AS lost_device_windows
FROM turned_away LEFT JOIN lost USING (bound_ms)
GROUP BY ALL
