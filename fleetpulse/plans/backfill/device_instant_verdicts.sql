SELECT dev_id, t, bool_or(failed) AS failed FROM uploaded GROUP BY ALL
