-- uses: _logger_lines
SELECT site, file_name, CAST(line_no AS INTEGER) AS line_no, signal_no, ts_utc, signal, value FROM readings
WHERE NOT (signal IN ('Itron Gas volume 2', 'Itron Gas volume 3') OR (starts_with(signal, 'Weather Temp Air') AND signal <> 'Weather Temp Air'))
