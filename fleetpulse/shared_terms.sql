-- Terms that the definitions of the queries share.
WITH archived AS (
    SELECT *,
        coalesce(v = '2', false) AS failed,
        t - (t % 60000 + 60000) % 60000 AS t_minute,
        t - (t % 3600000 + 3600000) % 3600000 AS t_hour,
        t - (t % 86400000 + 86400000) % 86400000 AS t_day
    FROM device_messages
    WHERE dev_id IS NOT NULL AND t IS NOT NULL
),
heartbeats AS (
    SELECT * FROM archived WHERE metric = 'alive'
),
heartbeat_windows AS (
    SELECT *, t_minute - unnest([0, 60000, 120000]) AS window_start FROM heartbeats
),
device_windows AS (
    SELECT dev_id, window_start, bool_or(failed) AS failed FROM heartbeat_windows GROUP BY ALL
),
window_counts AS (
    SELECT window_start, count(*) AS open_count, count(*) FILTER (failed) AS fail_count
    FROM device_windows
    GROUP BY ALL
),
instants AS (
    SELECT *,
        lag(t) OVER in_time AS previous_t, lag(failed) OVER in_time AS previous_failed,
        lead(t) OVER in_time AS next_t, lead(failed) OVER in_time AS next_failed
    FROM (SELECT dev_id, t, bool_or(failed) AS failed FROM heartbeats GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY dev_id ORDER BY t)
),
sensor_readings AS (
    SELECT *, try_cast(v AS DOUBLE) AS reading
    FROM archived
    WHERE metric <> 'alive' AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
),
clocked_heartbeats AS (
    SELECT *
    FROM (
        SELECT *, greatest(0, max(t) OVER arrived_before) AS clock
        FROM archived
        WINDOW arrived_before AS (
            ORDER BY arrived_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    WHERE metric = 'alive'
),
split_lines AS (
    SELECT file_name, line_no, len(f) AS fields,
        f[1] AS dev_id, f[2] AS s_id, f[3] AS metric, f[4] AS v, f[5] AS unit,
        CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS t
    FROM (SELECT *, string_split(line, ',') AS f FROM late_lines)
),
uploaded AS (
    SELECT *, v = '2' AS failed FROM split_lines WHERE t IS NOT NULL
),
uploaded_windows AS (
    SELECT *, t - (t % 60000 + 60000) % 60000 - unnest([0, 60000, 120000]) AS window_start
    FROM uploaded
    WHERE metric = 'alive'
),
recounted_windows AS (
    SELECT window_start,
        count(DISTINCT dev_id) AS open_count,
        count(DISTINCT dev_id) FILTER (failed) AS fail_count,
        count(DISTINCT file_name) AS late_files
    FROM (
        SELECT window_start, dev_id, failed, file_name FROM uploaded_windows
        UNION ALL
        SELECT window_start, dev_id, failed, NULL FROM heartbeat_windows
    )
    GROUP BY ALL
    HAVING late_files > 0
),
parsed_payloads AS (
    SELECT topic_partition, msg_offset, arrived_ms,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        doc ->> '$.devId' AS dev_id, doc ->> '$.sId' AS s_id, doc ->> '$.metric' AS metric,
        doc ->> '$.v' AS v, doc ->> '$.unit' AS unit,
        CASE WHEN regexp_full_match(doc ->> '$.t', '[+-]?[0-9]+')
            THEN try_cast(doc ->> '$.t' AS BIGINT) END AS t
    FROM (
        -- Numbers are quoted so that they keep their spelling.
        SELECT *, CASE WHEN json_valid(payload)
            THEN regexp_replace(payload, '(\w"\s*:\s*)(-?[0-9][-+.eE0-9]*)', '\1"\2"', 'g') END AS doc
        FROM topic_messages
    )
),
streamed AS (
    SELECT *, coalesce(v = '2', false) AS failed,
        t - (t % 60000 + 60000) % 60000 AS t_minute,
        greatest(0, max(t) OVER arrived_before) - 10000 AS watermark,
        max(t) OVER () - 10000 AS final_watermark
    FROM parsed_payloads
    WHERE dev_id IS NOT NULL AND t IS NOT NULL
    WINDOW arrived_before AS (ORDER BY arrived_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
streamed_windows AS (
    SELECT *, t_minute - unnest([0, 60000, 120000]) AS window_start
    FROM streamed
    WHERE metric = 'alive'
)
