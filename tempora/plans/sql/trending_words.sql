-- The 20 words of each hour with the largest log-likelihood ratio against the hour before.
WITH w AS (SELECT arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000) AS h, unnest(string_split(line, ' ')) AS word FROM word_lines),
c AS (SELECT h, word, count(*) AS k FROM w WHERE word <> '' GROUP BY h, word),
t AS (SELECT h, sum(k) AS k FROM c GROUP BY h),
j AS (SELECT c.h, c.word, c.k AS a, coalesce(p.k, 0) AS b, t.k AS n, q.k AS m
      FROM c JOIN t ON t.h = c.h JOIN t q ON q.h = c.h - 3600000 LEFT JOIN c p ON p.h = c.h - 3600000 AND p.word = c.word),
s AS (SELECT *, 2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b > 0 THEN b * ln(b / (m * (a + b) / (n + m))) ELSE 0 END) AS score
      FROM j WHERE a * m > b * n)
SELECT h AS hour_start, word, a AS count, b AS previous_count, score FROM s
QUALIFY row_number() OVER (PARTITION BY h ORDER BY round(score, 9) DESC, word) <= 20
