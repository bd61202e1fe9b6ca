-- Readings with every field present.
SELECT seq, id, ts_ms, temperature FROM sensor_readings
WHERE seq IS NOT NULL AND id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL
