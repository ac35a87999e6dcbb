-- uses: _dense_series
SELECT site, signal, ts_utc,
       CASE WHEN signal = 'TgasIn' AND NOT (value BETWEEN -5 AND 100) THEN NULL
            WHEN signal = 'PgasIn' AND NOT (value BETWEEN -2 AND 70) THEN NULL
            ELSE value END AS value
FROM dense WHERE signal IN ('TgasIn', 'PgasIn')
