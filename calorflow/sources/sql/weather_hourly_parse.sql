SELECT DISTINCT ON (stn, yyyymmdd, hh) CAST(stn AS BIGINT) AS stn,
       (CAST(try_strptime(yyyymmdd, '%Y%m%d') AS TIMESTAMP) + to_hours(hh)) AS hour_end_utc,
       t / 10.0 AS temp_c, p / 10.0 AS pressure_hpa, CAST(u AS DOUBLE) AS humidity
FROM weather_hourly
WHERE regexp_full_match(yyyymmdd, '[0-9]{8}') AND try_strptime(yyyymmdd, '%Y%m%d') IS NOT NULL AND hh BETWEEN 1 AND 24
