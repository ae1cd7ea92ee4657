SELECT t_day AS day_start, concat(dev_id, ',', s_id, ',', metric, ',', v, ',', unit, ',', t) AS line
FROM archived
WHERE NOT regexp_matches(concat(dev_id, s_id, metric, v, unit), '[,\r\n]')
