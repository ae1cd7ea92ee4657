WITH alarming AS (
    SELECT *, window_start - 60000 * row_number() OVER (ORDER BY window_start) AS run
    FROM window_counts
    WHERE open_count >= 5 AND fail_count * 4 >= open_count
),
incidents AS (
    SELECT min(window_start) AS incident_start, max(window_start) + 180000 AS incident_end,
        count(*) AS alarming_windows, max(fail_count / open_count) AS peak_fail_rate
    FROM alarming
    GROUP BY run
    HAVING count(*) >= 3
)
SELECT incidents.*, count(DISTINCT dev_id) AS faulty_devices
FROM incidents JOIN heartbeats ON failed AND t >= incident_start AND t < incident_end
GROUP BY ALL
