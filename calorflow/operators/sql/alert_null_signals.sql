-- uses: _hourly
SELECT site, day, signal, kind, null_hours
FROM (SELECT site, CAST(timezone('Europe/Amsterdam', timezone('UTC', hour)) AS DATE) AS day, signal, kind,
             count(*) FILTER (WHERE value IS NULL) AS null_hours
      FROM hour_rows
      WHERE kind IN ('gauge', 'diff') AND signal NOT IN ('Eastron02 Total Power', 'Modem Network')
      GROUP BY ALL)
WHERE null_hours > 0
