-- Running maximum of sensor_1 in arrival order; NaN propagates.
SELECT seq, id, temperature,
       max(temperature) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM sensor_readings WHERE id = 'sensor_1' AND temperature IS NOT NULL
