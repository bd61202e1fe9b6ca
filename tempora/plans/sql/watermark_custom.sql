-- 5 s-delayed watermark per event plus every distinct (key, ts + 10 s) timer.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d),
p0 AS (SELECT seq, source, arrival_ms, toks[1] AS key, toks[2] AS f2,
              CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN try_cast(toks[2] AS HUGEINT) * 1000 END AS ms FROM f),
p AS (SELECT seq, source, arrival_ms, key, CAST(ms AS BIGINT) AS ts_ms FROM p0
      WHERE ms IS NOT NULL AND ms BETWEEN -9223372036854775808 AND 9223372036854775807),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM p)
SELECT 'element' AS kind, seq, key, mx - 5001 AS wm_before, CAST(NULL AS BIGINT) AS fire_ms FROM w
UNION ALL
SELECT DISTINCT 'timer' AS kind, CAST(NULL AS BIGINT) AS seq, key, CAST(NULL AS BIGINT) AS wm_before, ts_ms + 10000 AS fire_ms FROM p
