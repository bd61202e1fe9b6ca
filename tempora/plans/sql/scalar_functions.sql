-- Per reading: text time, timestamp, Fahrenheit, above 20, label.
SELECT seq,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') AS ts_text,
       epoch_ms(ts_ms) AS ts,
       temperature * 9 / 5 + 32 AS fahrenheit,
       CASE WHEN temperature IS NULL THEN NULL WHEN isnan(temperature) THEN false
            ELSE temperature > 20 END AS above_20,
       id || '@' || CAST(ts_ms AS VARCHAR) AS label
FROM sensor_readings
