-- Windows whose high or low from on-time readings differs from that of all readings.
WITH w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm,
                  ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws
           FROM sensor_readings),
k AS (SELECT *, coalesce(ws + 5000 - 1 <= wm, false) AS late FROM w WHERE temperature IS NOT NULL),
g AS (SELECT id, ws, max(temperature) FILTER (WHERE NOT late) AS ph, min(temperature) FILTER (WHERE NOT late) AS pl,
             max(temperature) AS h, min(temperature) AS l, count(*) FILTER (WHERE late) AS late_readings
      FROM k GROUP BY id, ws),
f AS (SELECT id, ws, ph, CASE WHEN isnan(ph) THEN ph ELSE pl END AS pl, h, CASE WHEN isnan(h) THEN h ELSE l END AS l, late_readings FROM g)
SELECT id, ws AS window_start, ws + 5000 AS window_end, ph AS published_high, pl AS published_low,
       h AS high, l AS low, late_readings
FROM f WHERE h IS DISTINCT FROM ph OR l IS DISTINCT FROM pl
