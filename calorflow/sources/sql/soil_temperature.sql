SELECT DISTINCT ON (stn, yyyymmdd, hh) CAST(stn AS BIGINT) AS stn,
       (CAST(try_strptime(yyyymmdd, '%Y%m%d') AS TIMESTAMP) + to_hours(hh)) AS hour_end_utc,
       tb1 / 10.0 AS tb1_c, tb2 / 10.0 AS tb2_c, tb3 / 10.0 AS tb3_c, tb4 / 10.0 AS tb4_c, tb5 / 10.0 AS tb5_c,
       tnb1 / 10.0 AS tnb1_c, tnb2 / 10.0 AS tnb2_c, txb1 / 10.0 AS txb1_c, txb2 / 10.0 AS txb2_c
FROM soil_hourly
WHERE regexp_full_match(yyyymmdd, '[0-9]{8}') AND try_strptime(yyyymmdd, '%Y%m%d') IS NOT NULL AND hh BETWEEN 1 AND 24
