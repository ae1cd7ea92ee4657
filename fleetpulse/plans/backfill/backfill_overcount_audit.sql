WITH reports AS (
    SELECT window_start, dev_id, t, bool_or(failed) AS failed FROM uploaded_windows GROUP BY ALL
)
SELECT window_start,
    count(*) AS added_open,
    count(*) FILTER (r.failed) AS added_fail,
    count(DISTINCT dev_id) FILTER (k.failed IS NULL) AS true_open,
    count(DISTINCT dev_id) FILTER (r.failed AND k.failed IS NOT TRUE) AS true_fail,
    added_open - true_open AS excess_open,
    added_fail - true_fail AS excess_fail
FROM reports r LEFT JOIN device_windows k USING (window_start, dev_id)
GROUP BY window_start
