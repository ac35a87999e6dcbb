-- uses: _dense_series
-- Hourly values: gauge means and counter increment sums, blanked when the hour holds a run of
-- five NULL minutes, and the counter's first reading of the hour.
, counters AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY site, signal ORDER BY minute
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
    FROM minutes WHERE signal = 'Itron Gas volume 1' OR ends_with(signal, 'FlowTotal')
),
deltas AS (
    SELECT site, signal, minute, coalesce(lead(x) OVER (PARTITION BY site, signal ORDER BY minute) - x, 0.0) AS delta
    FROM counters
),
flagged AS (
    SELECT m.site, m.signal, m.minute, m.value, d.delta, date_trunc('hour', m.minute) AS hour,
           (count(m.value) OVER ahead = 0 AND count(*) OVER ahead = 5) AS run_start
    FROM minutes m LEFT JOIN deltas d ON d.site = m.site AND d.signal = m.signal AND d.minute = m.minute
    WINDOW ahead AS (PARTITION BY m.site, m.signal, date_trunc('hour', m.minute) ORDER BY m.minute
                     ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
hourly AS (
    SELECT site, signal, hour, bool_or(run_start) AS blank, (CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / CAST(count(value) AS DOUBLE)) AS mean, sum(delta) AS total,
           arg_min(value, minute) FILTER (WHERE value IS NOT NULL) AS first_value,
           (signal = 'Itron Gas volume 1' OR ends_with(signal, 'FlowTotal')) AS counter
    FROM flagged GROUP BY site, signal, hour
),
hour_rows AS (
SELECT site, signal, 'gauge' AS kind, hour, CASE WHEN NOT blank THEN mean END AS value FROM hourly WHERE NOT counter
UNION ALL
SELECT site, signal, 'diff' AS kind, hour, CASE WHEN NOT blank THEN total END AS value FROM hourly WHERE counter
UNION ALL
SELECT site, signal, 'actual' AS kind, hour, first_value AS value FROM hourly WHERE counter
)
