-- uses: _dense_series
SELECT site, ts_utc, timezone('Europe/Amsterdam', timezone('UTC', ts_utc)) AS ts_local, signal, value FROM snapped
