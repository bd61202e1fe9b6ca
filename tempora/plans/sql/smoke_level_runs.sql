-- Runs of one smoke level in (ts_ms, seq) order, with their bounds, reports and alerts.
WITH lv AS (SELECT seq, ts_ms, level FROM smoke_levels WHERE level IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(level) OVER (ORDER BY ts_ms, seq) IS NULL
                      OR lag(level) OVER (ORDER BY ts_ms, seq) <> level THEN 1 ELSE 0 END AS new_run FROM lv),
n AS (SELECT *, sum(new_run) OVER (ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f),
runs AS (SELECT run, arg_min(level, (ts_ms, seq)) AS level, min(ts_ms) AS start_ms, count(*) AS reports FROM n GROUP BY run),
r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 20),
a AS (SELECT r.seq, (SELECT run FROM n WHERE n.ts_ms <= r.ts_ms ORDER BY n.ts_ms DESC, n.seq DESC LIMIT 1) AS run,
             (SELECT level FROM n WHERE n.ts_ms <= r.ts_ms ORDER BY n.ts_ms DESC, n.seq DESC LIMIT 1) AS lvl FROM r),
c AS (SELECT run, count(*) AS alerts FROM a WHERE lvl = 'high' GROUP BY run)
SELECT runs.run, runs.level, runs.start_ms, nx.start_ms AS end_ms, runs.reports, coalesce(c.alerts, 0) AS alerts
FROM runs LEFT JOIN runs nx ON nx.run = runs.run + 1 LEFT JOIN c ON c.run = runs.run
