-- Each word's count per minute of arrival.
WITH t AS (SELECT seq, arrival_ms, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM (SELECT seq, arrival_ms, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM word_lines)), w AS (SELECT *, arrival_ms - (((arrival_ms % 60000) + 60000) % 60000) AS ws FROM t)
SELECT ws AS window_start, ws + 60000 AS window_end, word, count(*) AS count FROM w GROUP BY ws, word
