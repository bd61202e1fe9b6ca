-- Tokens of each line split at single spaces, trailing empty tokens dropped.
WITH t AS (SELECT seq, arrival_ms, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM (SELECT seq, arrival_ms, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM word_lines))
SELECT seq, CAST(pos AS INTEGER) AS pos, word FROM t
