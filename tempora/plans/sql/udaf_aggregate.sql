-- A (sum, count) mean per sensor and 5 s window; a NaN makes it NaN.
SELECT id, ws AS window_start, ws + 5000 AS window_end,
       CASE WHEN isnan(max(temperature)) THEN 'NaN'::DOUBLE ELSE sum(temperature) / count(temperature) END AS result
FROM (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws
      FROM sensor_readings WHERE temperature IS NOT NULL)
GROUP BY id, ws
