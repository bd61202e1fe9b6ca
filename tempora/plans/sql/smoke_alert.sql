-- Readings above 20 while the last level at or before them is high (initially low).
WITH lv AS (SELECT seq, ts_ms, level FROM smoke_levels WHERE level IS NOT NULL),
r AS (SELECT * FROM sensor_readings
      WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 20),
j AS (
  SELECT r.seq, r.id, r.ts_ms, r.temperature,
         (SELECT level FROM lv WHERE lv.ts_ms <= r.ts_ms ORDER BY lv.ts_ms DESC, lv.seq DESC LIMIT 1) AS lvl
  FROM r)
SELECT seq, id, ts_ms, temperature FROM j WHERE coalesce(lvl, 'low') = 'high'
