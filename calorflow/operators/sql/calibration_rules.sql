-- uses: _dense_series
SELECT s.site, s.ts_utc, s.signal,
       s.value * coalesce((SELECT product(c.factor) FROM calibration c
                           WHERE c.site = s.site AND regexp_matches(s.signal, c.pattern)
                             AND timezone('Europe/Amsterdam', timezone('UTC', s.ts_utc)) < c.valid_to), 1.0) AS value
FROM snapped s
