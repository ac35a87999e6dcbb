-- uses: _dense_series
SELECT site, ts_utc, CAST(count(value) AS INTEGER) AS kept_signals FROM dense
GROUP BY site, ts_utc
HAVING bool_or(present) OR bool_or(signal IN ('PgasIn', 'TgasIn') AND value IS NOT NULL)
