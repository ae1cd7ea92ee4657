WITH live AS (
    SELECT window_start, window_start + 180000 AS window_end,
        count(DISTINCT dev_id) AS open_count, count(DISTINCT dev_id) FILTER (failed) AS fail_count,
        2000::BIGINT AS device_amount,
        open_count / 2000 AS open_rate, fail_count / open_count AS fail_rate
    FROM (SELECT *, t_minute - unnest([0, 60000, 120000]) AS window_start FROM clocked_heartbeats)
    WHERE window_start + 179999 > clock - 10000
        AND window_start + 190000 < (SELECT max(t) FROM archived)
    GROUP BY window_start
),
published AS (
    FROM live UNION ALL BY NAME FROM window_stats ANTI JOIN live USING (window_start)
),
raised AS (
    SELECT window_start, window_end, device_amount,
        coalesce(open_count, 0) + count(DISTINCT dev_id) AS devices_on,
        coalesce(fail_count, 0) + count(DISTINCT dev_id) FILTER (failed) AS devices_faulty
    FROM published JOIN uploaded ON t >= window_start AND t < window_end
    GROUP BY window_start, window_end, device_amount, open_count, fail_count
)
FROM published ANTI JOIN raised USING (window_start)
UNION ALL
SELECT window_start, window_end, devices_on, devices_faulty, device_amount,
    devices_on / nullif(device_amount, 0), devices_faulty / nullif(devices_on, 0)
FROM raised
