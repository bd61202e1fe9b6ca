-- Every reading mapped to its id.
SELECT seq, id FROM sensor_readings
