-- Per sensor and hour: temperatures, smoke alerts and milliseconds of open gate.
WITH r AS (SELECT DISTINCT id, ts_ms, temperature, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS h
           FROM sensor_readings WHERE temperature > -999.9 AND temperature < 999.9),
a AS (SELECT *, coalesce((SELECT level FROM smoke_levels s WHERE s.level IS NOT NULL AND s.ts_ms <= r.ts_ms
                          ORDER BY s.ts_ms DESC, s.seq DESC LIMIT 1), 'low') AS level FROM r),
g AS (SELECT id, h, count(*) AS readings, min(temperature) AS low, max(temperature) AS high,
             sum(temperature) / count(*) AS avg_temperature, count(*) FILTER (WHERE temperature > 20 AND level = 'high') AS smoke_alerts
      FROM a GROUP BY id, h),
c AS (SELECT id, ts_ms AS s, ts_ms + duration_ms AS e FROM switch_commands WHERE duration_ms > 0),
-- An hour's open time: between neighbouring command edges, the stretches that some command covers.
x AS (SELECT g.id, g.h, greatest(c.s, g.h) AS s, least(c.e, g.h + 3600000) AS e
      FROM g JOIN c ON c.id = g.id AND c.s < g.h + 3600000 AND c.e > g.h),
y AS (SELECT *, max(e) OVER (PARTITION BY id, h ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM x),
o AS (SELECT id, h, sum(greatest(0, e - greatest(s, coalesce(reach, s)))) AS gate_open_ms FROM y GROUP BY id, h)
SELECT g.id, g.h AS hour_start, g.h + 3600000 AS hour_end, readings, low, high, avg_temperature, smoke_alerts,
       CAST(coalesce(gate_open_ms, 0) AS BIGINT) AS gate_open_ms
FROM g LEFT JOIN o ON o.id = g.id AND o.h = g.h
