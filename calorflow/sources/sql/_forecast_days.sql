-- Forecast days of archived pages: one row per <li> of the forecast list, fields from spans 0-12.
WITH items AS (
    SELECT page_id, station, fetched_at,
           regexp_extract_all(regexp_extract(regexp_replace(html, '[\r\n]', ' ', 'g'), '<ul class="weather-map__table">(.*?)</ul>', 1),
                              '<li>(.*?)</li>', 1) AS lis
    FROM forecast_pages
),
days AS (
    SELECT page_id, station, fetched_at, unnest(lis) AS li, generate_subscripts(lis, 1) AS item FROM items
),
spans AS (
    SELECT *, regexp_extract_all(li, '<span>(.*?)</span>', 1) AS sp FROM days
),
parts AS (
    SELECT *,
           regexp_extract(sp[1], '([0-9]{1,2})\s+([a-z]+)\s*$', 1) AS dd,
           list_position(['jan', 'feb', 'mrt', 'apr', 'mei', 'jun', 'jul', 'aug', 'sep', 'okt', 'nov', 'dec'],
                         regexp_extract(sp[1], '([0-9]{1,2})\s+([a-z]+)\s*$', 2)) AS mm,
           CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS base,
           regexp_extract(sp[3], '^\s*(-?[0-9]+)\s*&deg;', 1) AS tmax,
           regexp_extract(sp[5], '^\s*(-?[0-9]+)\s*&deg;', 1) AS tmin,
           regexp_extract(sp[7], '^\s*([0-9]+(?:\.[0-9]+)?)\s*mm', 1) AS rain,
           regexp_extract(sp[9], '^\s*(-?[0-9]+)\s*%', 1) AS chance,
           regexp_extract(sp[11], '^\s*(-?[0-9]+)\s*%', 1) AS sun,
           regexp_extract(sp[13], '^\s*([A-Za-z]+)', 1) AS wdir,
           regexp_extract(sp[13], '([0-9]+)\s*$', 1) AS wbft
    FROM spans
),
dated AS (
    SELECT *,
           CAST(try_strptime(printf('%04d-%02d-%02d', year(base), mm, TRY_CAST(dd AS INTEGER)), '%Y-%m-%d') AS DATE) AS this_year,
           CAST(try_strptime(printf('%04d-%02d-%02d', year(base) + 1, mm, TRY_CAST(dd AS INTEGER)), '%Y-%m-%d') AS DATE) AS next_year
    FROM parts
),
extracted AS (
SELECT CAST(page_id AS BIGINT) AS page_id, CAST(station AS BIGINT) AS station, CAST(item AS INTEGER) AS item,
       CASE WHEN coalesce(mm, 0) > 0 AND dd <> '' THEN CASE WHEN this_year >= base THEN this_year ELSE next_year END END AS forecast_date,
       CASE WHEN tmax <> '' THEN CAST(tmax AS INTEGER) END AS max_c,
       CASE WHEN tmin <> '' THEN CAST(tmin AS INTEGER) END AS min_c,
       CASE WHEN rain <> '' THEN CAST(rain AS DOUBLE) END AS rain_mm,
       CASE WHEN chance <> '' THEN CAST(chance AS INTEGER) END AS rain_chance,
       CASE WHEN sun <> '' THEN CAST(sun AS INTEGER) END AS sunshine,
       CASE WHEN wdir <> '' THEN wdir END AS wind_dir,
       CASE WHEN wbft <> '' THEN CAST(wbft AS INTEGER) END AS wind_bft
FROM dated
)
