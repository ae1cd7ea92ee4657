SELECT window_start,
    count(DISTINCT dev_id) / 2000 AS open_rate,
    count(DISTINCT dev_id) FILTER (failed) / count(DISTINCT dev_id) AS fail_rate
FROM streamed_windows
WHERE window_start + 179999 > watermark AND window_start + 179999 <= final_watermark
GROUP BY window_start
HAVING bool_or(failed)
