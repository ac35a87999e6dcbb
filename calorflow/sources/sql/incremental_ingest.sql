-- uses: _logger_lines
SELECT site, log_date, CAST(count(*) AS INTEGER) AS files,
       log_date < max(log_date) OVER (PARTITION BY site) AS sealed,
       NOT (log_date < max(log_date) OVER (PARTITION BY site)) AS reread
FROM dated WHERE accepted AND log_date IS NOT NULL
GROUP BY site, log_date
