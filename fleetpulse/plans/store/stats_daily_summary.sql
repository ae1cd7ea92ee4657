SELECT window_start - (window_start % 86400000 + 86400000) % 86400000 AS day_start,
    count(*) AS stored_windows,
    count(*) FILTER (usable) AS usable_windows,
    avg(open_count) FILTER (usable) AS mean_open,
    max(open_count) FILTER (usable) AS peak_open,
    first(window_start ORDER BY open_count DESC, window_start) FILTER (usable) AS peak_window_start,
    sum(fail_count) FILTER (usable) / nullif(sum(open_count) FILTER (usable), 0) AS fail_rate
FROM (SELECT *, open_count IS NOT NULL AND fail_count IS NOT NULL AS usable FROM window_stats)
GROUP BY 1
