-- Smoke reports with a valid level.
SELECT seq, ts_ms, level FROM smoke_levels WHERE level IN ('high', 'low')
