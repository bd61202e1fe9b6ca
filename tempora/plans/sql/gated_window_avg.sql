-- Mean temperature per sensor and minute over readings a command covers.
WITH p AS (
  SELECT r.* FROM sensor_readings r
  WHERE r.temperature IS NOT NULL AND EXISTS (
    SELECT 1 FROM switch_commands c
    WHERE c.id = r.id AND c.duration_ms IS NOT NULL AND c.duration_ms > 0
      AND c.ts_ms <= r.ts_ms AND r.ts_ms < c.ts_ms + c.duration_ms)),
w AS (SELECT *, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS ws FROM p)
SELECT id, ws AS window_start, ws + 60000 AS window_end, count(*) AS readings,
       CASE WHEN isnan(max(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS avg_temperature
FROM w GROUP BY id, ws
