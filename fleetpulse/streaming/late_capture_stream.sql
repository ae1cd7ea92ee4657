SELECT topic_partition, msg_offset, dev_id, s_id, metric, v, unit, t, watermark
FROM streamed
WHERE metric = 'alive' AND t_minute + 179999 <= watermark
