-- uses: _dense_series
SELECT site, hour,
       strftime(timezone('Europe/Amsterdam', timezone('UTC', hour + INTERVAL 1 HOUR)), '%d-%m-%Y') AS date_label,
       strftime(timezone('Europe/Amsterdam', timezone('UTC', hour + INTERVAL 1 HOUR)), '%H:%M:%S') AS time_label
FROM (SELECT DISTINCT site, date_trunc('hour', minute) AS hour FROM minutes)
