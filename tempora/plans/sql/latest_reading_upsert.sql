-- Latest reading per sensor by time, ties to the larger seq.
SELECT id, seq, ts_ms, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE rn = 1
