-- Each command's duration in whole seconds, plus one.
SELECT seq, CAST(duration_ms // 1000 AS INTEGER) AS value, CAST(duration_ms // 1000 AS INTEGER) + 1 AS result
FROM switch_commands WHERE duration_ms IS NOT NULL
