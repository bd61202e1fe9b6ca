-- Running maximum per sensor in arrival order; NaN propagates.
SELECT seq, id, temperature,
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
