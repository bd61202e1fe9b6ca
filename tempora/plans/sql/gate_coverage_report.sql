-- Per sensor and hour: readings passed by the legacy gate and by the extending form.
WITH c AS (SELECT * FROM switch_commands WHERE duration_ms IS NOT NULL AND duration_ms > 0),
ev AS (SELECT id, ts_ms + duration_ms AS t, 0 AS rk, 0 AS v FROM c
       UNION ALL SELECT id, ts_ms AS t, 1 AS rk, 1 AS v FROM c),
legacy AS (
  SELECT r.id, r.ts_ms FROM sensor_readings r
  WHERE (SELECT v FROM ev WHERE ev.id = r.id AND ev.t <= r.ts_ms ORDER BY ev.t DESC, ev.rk DESC LIMIT 1) = 1),
ext AS (
  SELECT r.id, r.ts_ms FROM sensor_readings r
  WHERE EXISTS (SELECT 1 FROM c WHERE c.id = r.id AND c.ts_ms <= r.ts_ms AND r.ts_ms < c.ts_ms + c.duration_ms)),
le AS (SELECT id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS ws, count(*) AS n FROM legacy GROUP BY ALL),
ex AS (SELECT id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS ws, count(*) AS n FROM ext GROUP BY ALL)
SELECT ex.id, ex.ws AS window_start, ex.ws + 3600000 AS window_end, CAST(coalesce(le.n, 0) AS BIGINT) AS passed,
       ex.n AS passed_extended, CAST(ex.n - coalesce(le.n, 0) AS BIGINT) AS cut_short
FROM ex LEFT JOIN le ON le.id = ex.id AND le.ws = ex.ws
