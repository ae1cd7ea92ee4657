WITH RECURSIVE fault_minutes AS (
    SELECT DISTINCT site, dev_id, t_minute FROM heartbeats JOIN devices USING (dev_id) WHERE failed
),
onsets AS (
    SELECT * FROM fault_minutes f
    ANTI JOIN fault_minutes e ON e.dev_id = f.dev_id AND e.t_minute = f.t_minute - 60000
),
linked AS (
    SELECT site, a.dev_id, b.dev_id AS other
    FROM onsets a JOIN onsets b USING (site, t_minute)
    WHERE a.dev_id <> b.dev_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
reachable (dev_id, other) AS (
    SELECT dev_id, dev_id FROM linked
    UNION
    SELECT l.dev_id, r.other FROM linked l JOIN reachable r ON r.dev_id = l.other
    WHERE r.other < l.dev_id
),
labels AS (
    SELECT dev_id, min(other) AS group_id FROM reachable GROUP BY ALL
)
SELECT dev_id, site, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT dev_id, site, count(*) AS links FROM linked GROUP BY ALL) JOIN labels USING (dev_id)
