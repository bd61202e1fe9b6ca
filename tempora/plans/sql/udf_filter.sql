-- A user predicate keeping the readings of sensor_1.
SELECT seq, id, ts_ms, temperature FROM sensor_readings WHERE id = 'sensor_1'
