SELECT coalesce(d.dev_id, h.dev_id) AS dev_id,
    CASE
        WHEN count(d.dev_id) = 0 THEN 'unregistered'
        WHEN count(t) = 0 THEN 'silent'
        WHEN bool_or(arrived_ms < commissioned_ms OR arrived_ms >= retired_ms) THEN 'out_of_service'
        ELSE 'ok'
    END AS status,
    min(site) AS site, count(t) AS heartbeats, max(t) AS last_t
FROM devices d FULL JOIN heartbeats h ON d.dev_id = h.dev_id
GROUP BY 1
