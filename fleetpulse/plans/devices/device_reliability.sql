SELECT dev_id,
    coalesce(sum(next_t - t) FILTER (is_step AND NOT failed), 0)::BIGINT AS healthy_ms,
    coalesce(sum(next_t - t) FILTER (is_step AND failed), 0)::BIGINT AS faulty_ms,
    count(*) FILTER (is_step AND NOT failed AND next_failed) AS failures,
    count(*) FILTER (is_step AND failed AND NOT next_failed) AS recoveries,
    healthy_ms / nullif(failures, 0) AS mtbf_ms,
    faulty_ms / nullif(recoveries, 0) AS mttr_ms
FROM (SELECT *, next_t - t <= 180000 AS is_step FROM instants)
GROUP BY dev_id
