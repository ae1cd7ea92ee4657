SELECT file_name,
    count(*) AS line_count,
    count(*) FILTER (t IS NULL) AS bad_lines,
    min(line_no) FILTER (t IS NULL) AS first_bad_line,
    bad_lines = 0 AS accepted,
    if(accepted, line_count, 0) AS loaded_messages,
    if(accepted, min(t), NULL) AS min_t,
    if(accepted, max(t), NULL) AS max_t
FROM split_lines
GROUP BY file_name
