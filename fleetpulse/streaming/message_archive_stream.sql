SELECT topic_partition, msg_offset, dev_id, s_id, metric, v, unit, t, arrived_ms,
    t - (t % 86400000 + 86400000) % 86400000 AS day_start
FROM streamed
