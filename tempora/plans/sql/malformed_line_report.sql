-- Per source and hour of arrival: rows, replayed copies and malformed deliveries.
WITH s AS (SELECT seq, any_value(source) AS source, any_value(arrival_ms) AS arrival_ms,
                  any_value(line) AS line, count(*) AS copies FROM event_lines GROUP BY seq),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM s),
p AS (SELECT *, CASE WHEN regexp_full_match(coalesce(toks[2], ''), '[+-]?[0-9]+') THEN try_cast(toks[2] AS HUGEINT) * 1000 END AS ms FROM f),
b AS (SELECT *, NOT coalesce(ms BETWEEN -9223372036854775808 AND 9223372036854775807, false) AS bad,
             arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000) AS ws FROM p)
SELECT source, ws AS window_start, ws + 3600000 AS window_end,
       CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS replayed,
       count(*) FILTER (WHERE bad) AS malformed
FROM b GROUP BY source, ws
