-- A user map from each reading to its id.
SELECT seq, id AS result FROM sensor_readings
