-- Coldest reading per sensor and 5 s window, ties to the smallest seq; NaN skipped.
SELECT id, ws AS window_start, ws + 5000 AS window_end, seq, ts_ms, temperature
FROM (SELECT *, row_number() OVER (PARTITION BY id, ws ORDER BY temperature, seq) AS rn
      FROM (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws
            FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)))
WHERE rn = 1
