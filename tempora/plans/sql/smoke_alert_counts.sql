-- Smoke alerts per sensor and hour.
WITH lv AS (SELECT seq, ts_ms, level FROM smoke_levels WHERE level IS NOT NULL),
r AS (SELECT * FROM sensor_readings
      WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 20),
j AS (
  SELECT r.seq, r.id, r.ts_ms, r.temperature,
         (SELECT level FROM lv WHERE lv.ts_ms <= r.ts_ms ORDER BY lv.ts_ms DESC, lv.seq DESC LIMIT 1) AS lvl
  FROM r),
a AS (SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS ws FROM j WHERE coalesce(lvl, 'low') = 'high')
SELECT id, ws AS window_start, ws + 3600000 AS window_end, count(*) AS alerts, max(temperature) AS max_temperature
FROM a GROUP BY id, ws
