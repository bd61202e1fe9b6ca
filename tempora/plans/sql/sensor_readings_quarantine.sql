-- Readings with a missing field.
SELECT seq, id, ts_ms, temperature FROM sensor_readings
WHERE seq IS NULL OR id IS NULL OR ts_ms IS NULL OR temperature IS NULL
