-- uses: _dense_series
SELECT site, ts_utc,
       bool_or(value IS NULL AND signal <> 'Modem Network' AND NOT ends_with(signal, 'FlowTotal') AND NOT starts_with(signal, 'Eastron02')) AS missing1,
       bool_or(value IS NULL AND signal <> 'Modem Network' AND NOT ends_with(signal, 'FlowTotal') AND NOT starts_with(signal, 'Eastron02')
               AND NOT starts_with(signal, 'Belimo')) AS missing2
FROM dense
GROUP BY site, ts_utc
