-- Each token with its word's count so far in (seq, pos) order.
WITH t AS (SELECT seq, arrival_ms, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM (SELECT seq, arrival_ms, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM word_lines))
SELECT seq, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM t
