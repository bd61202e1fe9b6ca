-- Colours: white below 0 once, black from 0 to under 30 twice, gray never.
WITH c AS (
  SELECT seq,
         CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'gray'
              WHEN temperature < 0 THEN 'white'
              WHEN temperature < 30 THEN 'black' ELSE 'gray' END AS value
  FROM sensor_readings)
SELECT seq, 1 AS rep, value FROM c WHERE value IN ('white', 'black')
UNION ALL
SELECT seq, 2 AS rep, value FROM c WHERE value = 'black'
