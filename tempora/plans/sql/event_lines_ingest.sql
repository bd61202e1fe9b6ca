-- Each delivery once.
SELECT DISTINCT seq, source, line, arrival_ms FROM event_lines
