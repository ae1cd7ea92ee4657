WITH judged AS (
    SELECT *,
        CASE
            WHEN NOT is_object THEN 'bad_json'
            WHEN t IS NULL THEN 'bad_time'
            WHEN dev_id IS NULL THEN 'no_device'
        END AS reject_reason
    FROM parsed_payloads
)
SELECT topic_partition, msg_offset, dev_id, s_id, metric, v, unit, t, reject_reason
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT topic_partition, msg_offset, reject_reason FROM judged WHERE reject_reason IS NOT NULL
