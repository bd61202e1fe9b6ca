-- Incremental high and low per window, finished with the bounds as text.
SELECT id,
       max(temperature) AS high,
       CASE WHEN isnan(max(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS low,
       strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS start_tm,
       strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS end_tm
FROM (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws
      FROM sensor_readings WHERE temperature IS NOT NULL)
GROUP BY id, ws
