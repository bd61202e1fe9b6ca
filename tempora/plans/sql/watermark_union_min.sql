-- Least of the per-feed watermarks, NULL until both feeds have sent a row.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d),
p0 AS (SELECT seq, source, arrival_ms, toks[1] AS key, toks[2] AS f2,
              CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN try_cast(toks[2] AS HUGEINT) * 1000 END AS ms FROM f),
p AS (SELECT seq, source, arrival_ms, key, CAST(ms AS BIGINT) AS ts_ms FROM p0
      WHERE ms IS NOT NULL AND ms BETWEEN -9223372036854775808 AND 9223372036854775807),
w AS (SELECT *,
        max(CASE WHEN source = 'A' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ma,
        max(CASE WHEN source = 'B' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM p)
SELECT seq, source, key, ts_ms,
       CASE WHEN ma IS NOT NULL AND mb IS NOT NULL THEN least(ma, mb) - 1 END AS wm_before
FROM w
