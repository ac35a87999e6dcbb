-- uses: _dense_series
SELECT site, ts_utc FROM dense
GROUP BY site, ts_utc
HAVING NOT coalesce(bool_or(coalesce((signal = 'Belimo01 FlowTotal' AND value < 1e4) OR (signal = 'Belimo02 FlowTotal' AND value < 1e3)
                                     OR (signal = 'Belimo03 FlowTotal' AND value < 1e3) OR (signal = 'Belimo01 FlowTotal' AND value > 1e8), false)), false)
