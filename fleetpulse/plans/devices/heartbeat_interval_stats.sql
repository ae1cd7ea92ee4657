WITH sorted AS (
    SELECT dev_id, count(gap) AS gaps, list(gap ORDER BY gap NULLS LAST) AS ascending,
        max(gap) AS max_gap_ms, count(*) FILTER (gap > 180000) AS long_gaps
    FROM (SELECT dev_id, t - previous_t AS gap FROM instants)
    GROUP BY ALL
)
SELECT dev_id, gaps,
    ascending[ceil(gaps / 2)::BIGINT] AS median_gap_ms,
    ascending[ceil(95 * gaps / 100)::BIGINT] AS p95_gap_ms,
    max_gap_ms, long_gaps
FROM sorted
