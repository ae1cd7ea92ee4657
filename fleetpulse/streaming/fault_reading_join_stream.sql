SELECT f.topic_partition AS fault_partition, f.msg_offset AS fault_offset,
    r.topic_partition AS reading_partition, r.msg_offset AS reading_offset,
    f.dev_id, f.t AS fault_t, r.t AS reading_t, r.v, r.unit
FROM streamed f JOIN streamed r ON r.dev_id = f.dev_id AND r.t BETWEEN f.t - 30000 AND f.t + 30000
WHERE f.metric = 'alive' AND f.failed AND r.metric = 'temp'
