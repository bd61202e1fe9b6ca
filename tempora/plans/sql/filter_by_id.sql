-- Readings of sensor_1, unchanged.
SELECT seq, id, ts_ms, temperature FROM sensor_readings WHERE id = 'sensor_1'
