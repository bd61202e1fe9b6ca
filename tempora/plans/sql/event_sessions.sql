-- Sessions of each key's parsed events, a minute or more apart.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d),
p0 AS (SELECT toks[1] AS key,
              CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN try_cast(toks[2] AS HUGEINT) * 1000 END AS ms FROM f),
p AS (SELECT key, CAST(ms AS BIGINT) AS ts_ms FROM p0
      WHERE ms IS NOT NULL AND ms BETWEEN -9223372036854775808 AND 9223372036854775807),
l AS (SELECT *, lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) AS prev FROM p),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms::HUGEINT - prev >= 60000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY key ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS session FROM l)
SELECT key, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS events FROM s GROUP BY key, session
