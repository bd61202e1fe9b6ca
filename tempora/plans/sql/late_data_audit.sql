-- Per delay and key: events and events behind that delay's watermark.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d),
p0 AS (SELECT seq, source, arrival_ms, toks[1] AS key, toks[2] AS f2,
              CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN try_cast(toks[2] AS HUGEINT) * 1000 END AS ms FROM f),
p AS (SELECT seq, source, arrival_ms, key, CAST(ms AS BIGINT) AS ts_ms FROM p0
      WHERE ms IS NOT NULL AND ms BETWEEN -9223372036854775808 AND 9223372036854775807),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM p),
dl AS (SELECT unnest([0, 5000, 60000, 300000]) AS delay_ms)
SELECT CAST(dl.delay_ms AS BIGINT) AS delay_ms, key, count(*) AS rows,
       count(*) FILTER (WHERE ts_ms < mx - dl.delay_ms - 1) AS late_rows
FROM w, dl GROUP BY dl.delay_ms, key
