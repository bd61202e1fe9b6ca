-- Per sensor: rows and counts of each fault kind.
WITH r AS (
  SELECT *,
         row_number() OVER (PARTITION BY id, ts_ms, temperature ORDER BY seq) AS copy_no,
         max(ts_ms) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM sensor_readings)
SELECT id,
       count(*) AS rows,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE isnan(temperature)) AS nan_temperature,
       count(*) FILTER (WHERE temperature = 0.0) AS zero_temperature,
       count(*) FILTER (WHERE temperature IN (999.9, -999.9)) AS error_codes,
       count(*) FILTER (WHERE copy_no > 1) AS repeated,
       count(*) FILTER (WHERE ts_ms < max_before) AS out_of_order
FROM r GROUP BY id
