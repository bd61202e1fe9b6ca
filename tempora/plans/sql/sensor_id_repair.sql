-- Each reading under its sensor's most used spelling.
WITH c AS (SELECT id, count(*) AS n, translate(trim(id, E' \t\n\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
           FROM sensor_readings GROUP BY id),
s AS (SELECT id, first_value(id) OVER (PARTITION BY plain ORDER BY n DESC, id) AS sensor FROM c)
SELECT seq, sensor, r.id AS sent_id, ts_ms, temperature FROM sensor_readings r JOIN s ON s.id = r.id
