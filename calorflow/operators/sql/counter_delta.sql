-- uses: _dense_series
SELECT site, signal || '_diff' AS signal, minute,
       coalesce(lead(x) OVER (PARTITION BY site, signal ORDER BY minute) - x, 0.0) AS delta
FROM (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY site, signal ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
      FROM minutes WHERE signal = 'Itron Gas volume 1' OR ends_with(signal, 'FlowTotal'))
