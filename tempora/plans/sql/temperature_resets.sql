-- Readings whose previous value (0.0 for the first) is 0.0 or higher; NaN compares false.
WITH r AS (
  SELECT seq, id, temperature,
         coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0) AS prev
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT seq, id, temperature FROM r
WHERE prev = 0.0 OR (NOT isnan(temperature) AND NOT isnan(prev) AND temperature < prev)
