-- uses: _hourly
SELECT site, signal, kind, hour, value FROM hour_rows
