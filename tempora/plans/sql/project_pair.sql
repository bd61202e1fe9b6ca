-- Every reading mapped to (id, temperature).
SELECT seq, id, temperature FROM sensor_readings
