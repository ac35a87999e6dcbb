SELECT DISTINCT ON (stn, yyyymmdd) CAST(stn AS BIGINT) AS stn, CAST(try_strptime(yyyymmdd, '%Y%m%d') AS DATE) AS day,
       tg / 10.0 AS tg_c, tn / 10.0 AS tn_c, tx / 10.0 AS tx_c,
       CASE WHEN rh = -1 THEN 0.0 ELSE rh / 10.0 END AS rain_mm, fg / 10.0 AS wind_ms,
       CAST(ddvec AS INTEGER) AS wind_dir, CAST(sp AS INTEGER) AS sunshine_pct
FROM weather_daily
WHERE regexp_full_match(yyyymmdd, '[0-9]{8}') AND try_strptime(yyyymmdd, '%Y%m%d') IS NOT NULL
