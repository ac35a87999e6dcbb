-- uses: _dense_series
SELECT site, signal, ts_local, ts_utc, value
FROM (SELECT site, signal, timezone('Europe/Amsterdam', timezone('UTC', ts_utc)) AS ts_local, ts_utc, value,
             row_number() OVER (PARTITION BY site, signal, timezone('Europe/Amsterdam', timezone('UTC', ts_utc)) ORDER BY ts_utc) AS rn
      FROM snapped)
WHERE rn = 1
