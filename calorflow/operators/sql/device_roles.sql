-- uses: _dense_series
, meters AS (
    SELECT DISTINCT site, CAST(regexp_extract(signal, '^Belimo0*(\d+)\b', 1) AS INTEGER) AS meter
    FROM snapped WHERE regexp_matches(signal, '^Belimo0*\d+\b')
),
ranked AS (
    SELECT site, meter, row_number() OVER (PARTITION BY site ORDER BY meter DESC) AS rk, count(*) OVER (PARTITION BY site) AS n
    FROM meters
),
site_counts AS (
    SELECT s.site, coalesce(max(r.n), 0) AS n
    FROM (SELECT DISTINCT site FROM snapped) s LEFT JOIN ranked r ON r.site = s.site
    GROUP BY s.site
)
SELECT site, 'hp' AS role, meter FROM ranked WHERE rk = 1 AND n >= 2
UNION ALL SELECT site, 'ov' AS role, meter FROM ranked WHERE rk = 2 AND n >= 2
UNION ALL SELECT site, 'boiler' AS role, meter FROM ranked WHERE meter = 1 AND n >= 2
UNION ALL SELECT site, 'error' AS role, CAST(NULL AS INTEGER) AS meter FROM site_counts WHERE n < 2
