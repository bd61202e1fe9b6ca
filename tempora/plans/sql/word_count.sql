-- Total count of each word.
WITH t AS (SELECT seq, arrival_ms, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM (SELECT seq, arrival_ms, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM word_lines))
SELECT word, count(*) AS count FROM t GROUP BY word
