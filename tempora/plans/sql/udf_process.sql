-- Readings strictly below 80 tagged for the side output.
SELECT 'side' AS tag, seq, id, ts_ms, temperature FROM sensor_readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature < 80
