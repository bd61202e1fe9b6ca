-- Readings whose last gate event at or before them (closings, then openings) is an opening.
WITH c AS (SELECT * FROM switch_commands WHERE duration_ms IS NOT NULL AND duration_ms > 0),
ev AS (SELECT id, ts_ms + duration_ms AS t, 0 AS rk, 0 AS v FROM c
       UNION ALL SELECT id, ts_ms AS t, 1 AS rk, 1 AS v FROM c),
st AS (
  SELECT r.seq, r.id, r.ts_ms, r.temperature,
         (SELECT v FROM ev WHERE ev.id = r.id AND ev.t <= r.ts_ms ORDER BY ev.t DESC, ev.rk DESC LIMIT 1) AS v
  FROM sensor_readings r)
SELECT seq, id, ts_ms, temperature FROM st WHERE v = 1
