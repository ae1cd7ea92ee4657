SELECT dev_id, s_id, metric, v, unit, t,
    count(*) AS copies,
    min(file_name) AS file_name,
    first(line_no ORDER BY file_name, line_no) AS line_no
FROM uploaded
ANTI JOIN (
    SELECT coalesce(dev_id, '') AS dev_id, coalesce(s_id, '') AS s_id, coalesce(metric, '') AS metric,
        coalesce(v, '') AS v, coalesce(unit, '') AS unit, t
    FROM device_messages
) USING (dev_id, s_id, metric, v, unit, t)
GROUP BY dev_id, s_id, metric, v, unit, t
