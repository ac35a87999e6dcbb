-- uses: _dense_series
SELECT site, day, signal, slots, nulls, round_even(nulls / slots * 1000.0, 0) / 1000.0 AS fraction
FROM (SELECT site, CAST(timezone('Europe/Amsterdam', timezone('UTC', ts_utc)) AS DATE) AS day, signal,
             count(*) AS slots, count(*) FILTER (WHERE value IS NULL) AS nulls
      FROM dense GROUP BY ALL)
