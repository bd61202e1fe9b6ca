-- Readings covered by some command of their sensor.
SELECT r.seq, r.id, r.ts_ms, r.temperature FROM sensor_readings r
WHERE EXISTS (SELECT 1 FROM switch_commands c
              WHERE c.id = r.id AND c.duration_ms IS NOT NULL AND c.duration_ms > 0
                AND c.ts_ms <= r.ts_ms AND r.ts_ms < c.ts_ms + c.duration_ms)
