-- Readings more than 4 standard deviations (0.1 at least) from the mean of their sensor's last ten minutes.
WITH r AS (SELECT * FROM sensor_readings WHERE temperature > -999.9 AND temperature < 999.9),
b AS (SELECT r.seq, r.id, r.ts_ms, r.temperature, count(*) AS n, avg(p.temperature) AS m, stddev_pop(p.temperature) AS sd
      FROM r JOIN r p ON p.id = r.id AND p.ts_ms >= r.ts_ms - 600000 AND p.ts_ms < r.ts_ms
      GROUP BY ALL)
SELECT seq, id, ts_ms, temperature, n AS baseline_readings, temperature - m AS deviation, 4 * greatest(0.1, sd) AS "limit"
FROM b WHERE n >= 10 AND abs(temperature - m) > 4 * greatest(0.1, sd)
