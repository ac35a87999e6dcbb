-- uses: _dense_series
SELECT site, signal, minute, value FROM minutes
