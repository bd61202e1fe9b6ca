-- High and low per 5 s event-time window under a 5 s-delayed watermark, with dropped counts.
WITH w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm,
                  ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws
           FROM sensor_readings),
k AS (SELECT *, coalesce(ws + 5000 - 1 <= wm, false) AS dropped FROM w)
SELECT id, ws AS window_start, ws + 5000 AS window_end,
       max(temperature) FILTER (WHERE NOT dropped) AS high,
       CASE WHEN isnan(max(temperature) FILTER (WHERE NOT dropped)) THEN 'NaN'::DOUBLE
            ELSE min(temperature) FILTER (WHERE NOT dropped) END AS low,
       count(temperature) FILTER (WHERE NOT dropped) AS readings,
       count(*) FILTER (WHERE dropped) AS dropped
FROM k GROUP BY id, ws
HAVING count(temperature) FILTER (WHERE NOT dropped) > 0
