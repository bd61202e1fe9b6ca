-- Deliveries with at least two fields as (key, value) text.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d)
SELECT seq, toks[1] AS key, toks[2] AS value FROM f WHERE len(toks) >= 2
