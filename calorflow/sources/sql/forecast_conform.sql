-- uses: _forecast_days
-- Forecasts in the units and codes of daily observations.
SELECT page_id, station, forecast_date,
       CAST(max_c * 10 AS DOUBLE) AS tx,
       CAST(min_c * 10 AS DOUBLE) AS tn,
       CASE WHEN rain_mm > 0 THEN rain_mm * 10 ELSE -10.0 END AS rh,
       CASE WHEN wind_bft BETWEEN 0 AND 12
            THEN ([0.1, 0.9, 2.45, 4.4, 6.7, 9.35, 12.3, 15.5, 18.95, 22.6, 26.45, 30.55, 34.0]::DOUBLE[])[wind_bft + 1] * 10 END AS fg,
       CASE wind_dir WHEN 'N' THEN 360 WHEN 'NO' THEN 45 WHEN 'O' THEN 90 WHEN 'ZO' THEN 135
                     WHEN 'Z' THEN 180 WHEN 'ZW' THEN 225 WHEN 'W' THEN 270 WHEN 'NW' THEN 315 END AS ddvec,
       sunshine AS sp
FROM extracted
