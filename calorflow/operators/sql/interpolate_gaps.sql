-- uses: _dense_series
-- Interior NULL runs of at most 20 rows of gauge signals, filled linearly by row position.
, gauges AS (
    SELECT *, row_number() OVER (PARTITION BY site, signal ORDER BY ts_utc) AS rn
    FROM dense
    WHERE NOT (signal = 'Itron Gas volume 1' OR ends_with(signal, 'FlowTotal') OR signal = 'Modem Network')
),
neighbours AS (
    SELECT *,
           last_value(CASE WHEN value IS NOT NULL THEN rn END IGNORE NULLS) OVER up AS prev_rn,
           last_value(value IGNORE NULLS) OVER up AS prev_v,
           first_value(CASE WHEN value IS NOT NULL THEN rn END IGNORE NULLS) OVER down AS next_rn,
           first_value(value IGNORE NULLS) OVER down AS next_v
    FROM gauges
    WINDOW up AS (PARTITION BY site, signal ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           down AS (PARTITION BY site, signal ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT site, signal, ts_utc,
       coalesce(value, CASE WHEN prev_rn IS NOT NULL AND next_rn IS NOT NULL AND next_rn - prev_rn - 1 <= 20
                            THEN prev_v + (next_v - prev_v) * (rn - prev_rn) / (next_rn - prev_rn) END) AS value
FROM neighbours
