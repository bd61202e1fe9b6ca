-- Readings strictly below 80 degrees (NaN and NULL excluded).
SELECT seq, id, ts_ms, temperature FROM sensor_readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature < 80
