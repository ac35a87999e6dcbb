-- uses: _logger_lines
SELECT site, file_name, CAST(line_no AS INTEGER) AS line_no, log_date, ts_utc, signal_no, signal, unit, tag, value, status FROM readings
