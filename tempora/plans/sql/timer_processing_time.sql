-- One alarm per key and arrival + 10 s, for deliveries with at least two fields.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d)
SELECT DISTINCT toks[1] AS key, arrival_ms + 10000 AS fire_ms FROM f WHERE len(toks) >= 2
