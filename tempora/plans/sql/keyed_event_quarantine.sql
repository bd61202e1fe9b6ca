-- Deliveries whose line fails the 'key seconds' rule, with their text.
WITH d AS (SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM d),
p AS (SELECT *, CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN try_cast(toks[2] AS HUGEINT) * 1000 END AS ms FROM f)
SELECT seq, line FROM p
WHERE NOT coalesce(ms BETWEEN -9223372036854775808 AND 9223372036854775807, false)
