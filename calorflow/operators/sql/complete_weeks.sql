-- uses: _dense_series
SELECT site, iso_year, iso_week, first_hour, last_hour
FROM (SELECT site, CAST(isoyear(h) AS INTEGER) AS iso_year, CAST(week(h) AS INTEGER) AS iso_week, min(h) AS first_hour, max(h) AS last_hour
      FROM (SELECT DISTINCT site, timezone('Europe/Amsterdam', timezone('UTC', date_trunc('hour', minute))) AS h FROM minutes)
      GROUP BY ALL)
WHERE epoch(last_hour) - epoch(first_hour) >= 6 * 86400 + 23 * 3600
