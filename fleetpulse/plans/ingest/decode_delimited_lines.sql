SELECT file_name, line_no, dev_id, s_id, metric, v, unit, t FROM uploaded
UNION ALL BY NAME
SELECT file_name, line_no, if(fields < 6, 'too_few_fields', 'bad_time') AS reject_reason
FROM split_lines
WHERE t IS NULL
