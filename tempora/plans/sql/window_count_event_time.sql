-- Events per key and 5 s window with a 5 s watermark delay, late rows dropped.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d),
p0 AS (SELECT seq, source, arrival_ms, toks[1] AS key, toks[2] AS f2,
              CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN try_cast(toks[2] AS HUGEINT) * 1000 END AS ms FROM f),
p AS (SELECT seq, source, arrival_ms, key, CAST(ms AS BIGINT) AS ts_ms FROM p0
      WHERE ms IS NOT NULL AND ms BETWEEN -9223372036854775808 AND 9223372036854775807),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM p),
k AS (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws FROM w)
SELECT key, ws AS window_start, ws + 5000 AS window_end, count(*) AS count FROM k
WHERE NOT (mx IS NOT NULL AND ws + 5000 - 1 <= mx - 5001)
GROUP BY key, ws
