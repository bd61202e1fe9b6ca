-- First arrival of each payload; NULL equals NULL and NaN equals NaN.
SELECT seq, id, ts_ms, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts_ms, temperature ORDER BY seq) AS rn
  FROM sensor_readings)
WHERE rn = 1
