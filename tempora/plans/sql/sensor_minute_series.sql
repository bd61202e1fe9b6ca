-- Every minute with a reading, and empty ones up to ten minutes after the last such minute.
WITH r AS (SELECT *, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS m FROM sensor_readings
           WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
k AS (SELECT id, m, count(*) AS n FROM r GROUP BY id, m),
g AS (SELECT DISTINCT id, m + 60000 * i AS m FROM k, range(0, 11) t(i) WHERE m + 60000 * i <= (SELECT max(m) FROM r))
SELECT g.id, g.m AS minute_start, coalesce(k.n, 0) AS readings,
       (SELECT temperature FROM r WHERE r.id = g.id AND r.ts_ms < g.m + 60000 ORDER BY r.ts_ms DESC, r.seq DESC LIMIT 1) AS temperature
FROM g LEFT JOIN k ON k.id = g.id AND k.m = g.m
