-- Readings gated by one literal command: sensor_1 for 10 s from the earliest reading.
WITH t0 AS (SELECT min(ts_ms) AS t FROM sensor_readings)
SELECT r.seq, r.id, r.ts_ms, r.temperature FROM sensor_readings r, t0
WHERE r.id = 'sensor_1' AND r.ts_ms >= t0.t AND r.ts_ms < t0.t + 10000
