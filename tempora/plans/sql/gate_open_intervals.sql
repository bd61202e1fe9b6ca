-- Maximal unions of [ts, ts + duration) per sensor; touching covers join.
WITH c AS (SELECT id, seq, ts_ms, ts_ms + duration_ms AS e FROM switch_commands
           WHERE duration_ms IS NOT NULL AND duration_ms > 0),
m AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM c),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR ts_ms > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM m)
SELECT id, min(ts_ms) AS open_ms, max(e) AS close_ms, count(*) AS commands FROM g GROUP BY id, grp
