-- uses: _logger_lines
SELECT site, file_name, received_at, accepted, log_date, CAST(len(data) AS INTEGER) AS data_lines FROM dated
