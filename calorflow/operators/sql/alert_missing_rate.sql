-- uses: _dense_series
SELECT site, day, other_nulls, belimo_fraction, other_nulls > 100 OR coalesce(belimo_fraction > 0.03, false) AS fired
FROM (SELECT site, day,
             CAST(coalesce(sum(nulls) FILTER (WHERE NOT starts_with(signal, 'Belimo')), 0) AS BIGINT) AS other_nulls,
             avg(fraction) FILTER (WHERE starts_with(signal, 'Belimo')) AS belimo_fraction
      FROM (SELECT site, day, signal, nulls, round_even(nulls / slots * 1000.0, 0) / 1000.0 AS fraction
            FROM (SELECT site, CAST(timezone('Europe/Amsterdam', timezone('UTC', ts_utc)) AS DATE) AS day, signal,
                         count(*) AS slots, count(*) FILTER (WHERE value IS NULL) AS nulls
                  FROM dense GROUP BY ALL))
      WHERE NOT starts_with(signal, 'Weather') AND NOT starts_with(signal, 'Eastron02') AND signal <> 'Modem Network'
      GROUP BY site, day)
